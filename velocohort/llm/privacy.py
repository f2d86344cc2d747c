"""Personal data replaced by surrogates, with DataFrame functions only.

E-mail addresses, network addresses, phone, payment card, social security and bank
account numbers, and names after a title are found in every text and replaced.
A surrogate depends on a secret key and on the entity that a value names, so it is
the same in every document and however the value is written: numbers with or without
spaces, addresses in any case, a person with or without the given name. It keeps the
value's kind, length and punctuation, and for names the title, gender and script.
Surrogates are checked over the whole corpus: two entities never share one, and none
is an entity that occurs itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocohort.llm.common import documents, marked, staged
from velocohort.operators.joins import hot_keys, lookup_join

#: Titles by gender; a name is one or two capitalised words after one of them.
MALE = ("Mr", "Herr", "Monsieur", "Señor", "г-н")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "г-жа")
#: Titles of either gender; here the last letter of the given name decides.
EITHER = ("Dr", "Prof")
#: Given names by gender and script, sixteen each.
GIVEN = {
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Karl Leon Martin Oscar Paul Simon Victor",
    ("female", "latin"): "Anna Bella Clara Diana Emma Flora Greta Helena Irene Julia Laura Maria Nora Olga Paula Sofia",
    ("male", "cyrillic"): "Антон Борис Вадим Глеб Денис Егор Захар Игорь Кирилл Лев Максим Никита Олег Павел Роман Юрий",
    ("female", "cyrillic"): "Анна Белла Вера Галина Дарья Ева Зоя Инна Кира Лидия Мария Нина Ольга Полина Раиса Юлия",
}
#: One syllable of a family name, and one letter, for each hexadecimal digit.
SYLLABLES = {
    "latin": "ba de fi go ha ke li mo na pe ri so ta ve wi zo",
    "cyrillic": "ба де фи го ха ке ли мо на пе ри со та ве ви зо",
}
LETTERS = {"latin": "bcdfghkmnprstvwz", "cyrillic": "бвгджзклмнпрстфх"}

#: Countries by the length of their bank account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account(length: int, countries: str) -> str:
    """Pattern of an account number in one piece or in groups of four, the last of which may be shorter."""
    groups, rest = divmod(length - 4, 4)
    last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}(?![\p{{L}}\p{{N}}])"


PATTERNS = {
    # Every repetition is of single characters and has a limit, so no text takes long or needs a deep stack.
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}][\p{L}\p{N}.-]{0,250}\.\p{L}{2,24}",
    "address": r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\p{N}]|\.\d)",
    # The last form is for countries that are not listed.
    "bank": rf"(?=[A-Z]{{2}}\d{{2}})(?:{'|'.join(_account(*a) for a in ACCOUNT_LENGTHS.items())}|[A-Z]{{2}}\d{{2}} ?[A-Z0-9]{{4}}(?: ?\d{{4}}){{2,6}}(?: ?\d{{1,3}})?(?![\p{{L}}\p{{N}}]))",
    "card": r"(?:\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{5}|3[0689]\d{2}[ -]?\d{6}[ -]?\d{4})(?!\p{N})",
    # Without a country code or brackets, only the usual 3-3-4 digits: other groups of numbers are just numbers.
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3,4}[ .-]\d{3,4}|\(\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\p{N})",
    "social": r"\d{3}-\d{2}-\d{4}(?!\p{N})",
    "name": rf"(?:{'|'.join(MALE + FEMALE + EITHER)})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
#: A word that may name someone whom the same text also names with a title.
WORD = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}++(?![\p{L}\p{N}])"
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(f'(?:{p})' for p in PATTERNS.values())})|(?<![\p{{L}}\p{{N}}])\+\d[\d ().-]{{7,}}\d"


def _picked(words: str, digit: Column) -> Column:
    """One of sixteen space-separated ``words``, by a hexadecimal digit."""
    return F.element_at(F.split(F.lit(words), " "), F.conv(digit, 16, 10).cast("int") + 1)


def _kept_format(value: Column, noise: Column) -> Column:
    """``value`` with each letter and digit replaced from ``noise``, keeping case, script and punctuation."""
    decimal = F.translate(noise, "abcdef", "012345")
    latin = F.translate(noise, "0123456789abcdef", LETTERS["latin"])
    cyrillic = F.translate(noise, "0123456789abcdef", LETTERS["cyrillic"])

    def replaced(char: Column, i: Column) -> Column:
        def at(source: Column) -> Column:
            return F.substring(source, F.pmod(i, F.length(noise)) + 1, F.lit(1))

        letter = F.when(char.rlike(r"\p{IsCyrillic}"), at(cyrillic)).otherwise(at(latin))
        return (
            F.when(char.rlike(r"\p{N}"), at(decimal))
            .when(char.rlike(r"\p{Lu}"), F.upper(letter))
            .when(char.rlike(r"\p{L}"), letter)
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(value, ""), replaced), "")


def _card(value: Column, noise: Column) -> Column:
    """A card number in the format of ``value`` whose last digit is the right check digit."""
    body = F.regexp_replace(_kept_format(value, noise), r"\d$", "")
    digits = F.reverse(F.split(F.regexp_replace(body, r"\D", ""), ""))

    def weighted(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(i % 2 == 0, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit.cast("int"))

    total = F.aggregate(F.transform(digits, weighted), F.lit(0), lambda a, d: a + d)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _entities(value: Column) -> tuple[Column, Column]:
    """What a value names in plain form, and for a full name also the person.

    Names give "family:" and the family name, and "male:" or "female:" and the full
    name, in lower case; numbers lose their punctuation, addresses their capitals.
    """
    words = F.split(value, " ")
    is_name = value.rlike(f"^{PATTERNS['name']}$")
    title = F.regexp_replace(words[0], r"\.$", "")
    gender = F.when(title.isin(*MALE) | (title.isin(*EITHER) & ~words[1].rlike("[aeая]$")), "male:").otherwise("female:")
    entity = (
        F.when(value.contains("@"), F.lower(value))
        .when(is_name, F.concat(F.lit("family:"), F.lower(F.element_at(words, -1))))
        .when(value.rlike(f"^{PATTERNS['address']}$"), value)
        .otherwise(F.regexp_replace(value, r"[^\p{L}\p{N}+]", ""))
    )
    return entity, F.when(is_name & (F.size(words) > 2), F.concat(gender, F.lower(F.concat_ws(" ", words[1], F.element_at(words, -1)))))


def _named(entity: Column, noise: Column, attempt: int) -> Column:
    """An invented family name, or a given name of the same gender before the family name it belongs to."""

    def invented(script: str, first: int, syllables: int) -> Column:
        return F.concat(F.lit(""), *[_picked(SYLLABLES[script], F.substring(noise, i, 1)) for i in range(first, first + syllables)])

    def named(script: str) -> Column:
        given = F.when(entity.startswith("male:"), _picked(GIVEN["male", script], F.substring(noise, 1, 1))).otherwise(
            _picked(GIVEN["female", script], F.substring(noise, 1, 1))
        )
        # Given names are few: where a family has more, syllables are added.
        person = F.concat(F.substring_index(entity, ":", 1), F.lit(":"), F.lower(given), invented(script, 2, attempt and attempt + 1), F.lit(" "), F.substring_index(entity, " ", -1))
        return F.when(entity.startswith("family:"), F.concat(F.lit("family:"), invented(script, 2, 4 + attempt))).otherwise(person)

    return F.when(entity.rlike(r"\p{IsCyrillic}"), named("cyrillic")).otherwise(named("latin"))


def surrogate(entity: Column, key: str, attempt: int = 0) -> Column:
    """The surrogate of one entity, in plain form too; another ``attempt`` gives another surrogate."""
    seed = F.concat(F.lit(f"{key}:{attempt}:"), entity)
    noise = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit(":")), 256))
    octets = [(F.conv(F.substring(noise, 1 + 4 * i, 4), 16, 10).cast("int") % 223 + 1).cast("string") for i in range(4)]
    user = F.concat(_kept_format(F.substring_index(entity, "@", 1), noise), F.translate(F.substring(noise, 120, 6), "0123456789abcdef", LETTERS["latin"]))
    return (
        F.when(entity.contains("@"), F.concat(user, F.lit("@example."), F.element_at(F.array(*map(F.lit, ("com", "net", "org"))), F.length(entity) % 3 + 1)))
        .when(entity.contains(":"), _named(entity, noise, attempt))
        .when(entity.rlike(f"^{PATTERNS['address']}$"), F.concat_ws(".", *octets))
        .when(entity.rlike(f"^{PATTERNS['card']}$"), _card(entity, noise))
        .when(entity.rlike(r"^(\+\d|[A-Z]{2}\d)"), F.concat(F.substring(entity, 1, 2), _kept_format(F.substring(entity, F.lit(3), F.length(entity)), noise)))
        .otherwise(_kept_format(entity, noise))
    )


def _written_like(value: Column, new: Column, person: Column) -> Column:
    """The plain surrogate ``new`` (and that of the ``person``) in the format of ``value``."""
    chars = F.split(F.regexp_replace(new, r"\+", ""), "")

    def laid(char: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(value, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        return F.when(char.rlike(r"[\p{L}\p{N}]"), F.get(chars, before)).otherwise(char)

    given = F.initcap(F.substring_index(F.substring_index(person, ":", -1), " ", 1))
    return (
        F.when(new.contains("@"), F.when(value == F.upper(value), F.upper(new)).otherwise(new))
        .when(new.startswith("family:"), F.concat_ws(" ", F.substring_index(value, " ", 1), given, F.initcap(F.substring_index(new, ":", -1))))
        .when(value.rlike(f"^{PATTERNS['address']}$"), new)
        .otherwise(F.array_join(F.transform(F.split(value, ""), laid), ""))
    )


def surrogates(values: DataFrame, key: str, attempts: int = 40) -> DataFrame:
    """A surrogate for each distinct ``value``: rows (value, surrogate), alike for values that name one entity.

    Of entities that draw one surrogate, the smallest gets it and the others draw
    again; so do entities that draw an entity of the corpus.
    """
    entity, person = _entities(F.col("value"))
    values = staged(values.select("value").distinct().select("value", entity.alias("entity"), person.alias("person")), "values")
    entities = values.select(F.explode(F.array_compact(F.array("entity", "person"))).alias("entity")).distinct()
    entities = staged(entities, "entities")
    taken, left = None, entities
    for attempt in range(attempts):
        drawn = left.select("entity", surrogate(F.col("entity"), key, attempt).alias("surrogate"))
        won = drawn.groupBy("surrogate").agg(F.min("entity").alias("entity"))
        won = won.join(entities.withColumnRenamed("entity", "surrogate"), "surrogate", "left_anti")
        if taken is not None:
            won = won.join(taken, "surrogate", "left_anti").unionByName(taken)
        taken = staged(won.select("entity", "surrogate"), "surrogates")
        left = entities.join(taken, "entity", "left_anti")
        if left.isEmpty():
            people = taken.select(F.col("entity").alias("person"), F.col("surrogate").alias("new_person"))
            found = values.join(taken, "entity").join(people, "person", "left")
            return found.select("value", _written_like(F.col("value"), F.col("surrogate"), F.col("new_person")).alias("surrogate"))
    raise ValueError(f"no free surrogates left after {attempts} attempts")


def _by_text(found: DataFrame, key: str) -> DataFrame:
    """What to write for each value in each text (digest, token, new), and for the bare names of people it names with a title."""
    pairs = lookup_join(found, surrogates(found, key), "value", hot=hot_keys(found, "value", 0.01))
    old, new = F.split("value", " "), F.split("surrogate", " ")
    words = F.arrays_zip(F.slice(old, 2, 2).alias("token"), F.slice(new, 2, 2).alias("new"))
    names = pairs.where(F.col("value").rlike(f"^{PATTERNS['name']}$")).select("digest", F.inline(words))
    names = names.groupBy("digest", "token").agg(F.min("new").alias("new"))
    return pairs.select("digest", F.col("value").alias("token"), F.col("surrogate").alias("new")).unionByName(names)


def replaced(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with surrogates, and n_replaced for every row of ``docs``.

    Someone named with a title is also replaced where the same text gives only the given or
    family name. A missing text becomes an empty one. Texts without personal data stay as
    they are. Names that never follow a title and phone numbers of bare digits are not found.
    """
    rows = documents(docs).withColumn("digest", F.md5("text"))
    found = rows.select("digest", F.explode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("value")).distinct()
    found = staged(found, "found")
    rows, every = marked(rows, found, "digest"), f"{ANY}|{WORD}"
    tokens = rows.where("__maybe").select("digest", F.posexplode(F.regexp_extract_all("text", F.lit(every), F.lit(0))).alias("at", "token"))
    tokens = tokens.distinct().join(_by_text(found, key), ["digest", "token"], "left")
    by_text = tokens.groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("at", "token", "new"))).alias("tokens"))
    filled = F.zip_with(F.split("text", every, -1), "tokens", lambda a, b: F.concat(a, F.coalesce(b.new, b.token, F.lit(""))))
    changed = rows.where("__maybe").join(by_text, "digest", "left").select(
        "doc_id",
        F.coalesce(F.array_join(filled, ""), "text").alias("text"),
        F.coalesce(F.size(F.filter("tokens", lambda t: t.new.isNotNull())), F.lit(0)).alias("n_replaced"),
    )
    return rows.where("not __maybe").select("doc_id", "text", F.lit(0).alias("n_replaced")).unionByName(changed)

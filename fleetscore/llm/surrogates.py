"""Replace private data in texts by surrogates of the same type, with SQL functions only.

A surrogate follows from a secret key and the entity, however it is written: a person is
known by the family name, with or without title and given name, a number by its digits, with
or without separators. It gets the same surrogate in every document. Digits become digits,
vowels vowels and consonants consonants of the same script and case; letters of other scripts
become Latin ones. Separators, country codes and the prefixes of keys stay. Addresses come
from ranges reserved for examples; a given name fits the title before it. Surrogates that two
entities share, or that equal an entity of the corpus, are drawn again until all are distinct;
later draws are longer, so there is always a free one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.llm.common import ensure_checkpoints

MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа"]
TITLE = "|".join(sorted(MALE_TITLES + FEMALE_TITLES, key=len, reverse=True))

# Groups of four and a shorter last one, which after a space needs a digit: "I" may be the next word. Norway's are the shortest.
IBAN = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?:[A-Z0-9]{1,3}| (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?|NO\d{2} ?\d{4} ?\d{4} ?\d{3}"

# In order of precedence. Every pattern starts at a boundary and is possessive or bounded, so search time is linear.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|(?:AKIA|ASIA)[A-Z0-9]{16}|(?:gh[opsu]_|sk-)[A-Za-z0-9]{20,}+)(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{N}]|\.\p{N})",
    "phone": r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\p{N})",
    "number": rf"(?<![\p{{L}}\p{{N}}])(?:\d{{3}}-\d{{2}}-\d{{4}}|\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|{IBAN})(?![\p{{L}}\p{{N}}])",
    "person": rf"(?<!\p{{L}})(?:{TITLE})\.? \p{{Lu}}\p{{Ll}}{{1,30}}+(?: \p{{Lu}}\p{{Ll}}{{1,30}}+)?",
}
ENTITY = "|".join(PATTERNS.values())
# Cheap test: texts without a digit, an at sign, the start of a key or a title hold no entity.
HINT = rf"[@0-9]|AKIA|ASIA|gh[opsu]_|sk-|[a-f]{{32}}|[A-F]{{32}}|(?:{TITLE})\.? \p{{Lu}}"

DIGITS = "0123456789"
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
ALPHABETS = [DIGITS, *LETTERS, *(a.upper() for a in LETTERS)]
PERSON = "person "
SEPARATORS = r"[^\p{L}\p{N}+]"
SAME_LENGTH = 3  # attempts before surrogates grow
# Keys are told apart by letter case and have no separators.
KEY = "^(?:AKIA|ASIA|gh[opsu]_|sk-)"
# What a surrogate keeps: the prefix of a key, the country code of a phone number or an account.
KEPT = KEY + r"|^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|^[A-Z]{2}(?=\d{2})"
GIVEN_NAMES = {
    ("latin", "male"): ["Adam", "Bruno", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Simon", "Tobias", "Victor"],
    ("latin", "female"): ["Alma", "Clara", "Emma", "Helena", "Irene", "Laura", "Marta", "Nora", "Sofia", "Vera"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Иван", "Михаил", "Олег", "Павел", "Сергей"],
    ("cyrillic", "female"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
}


def entities_of(text: Column) -> Column:
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))


def pick(choices: str, seed: Column, place: Column) -> Column:
    return F.substr(F.lit(choices), F.pmod(F.xxhash64(seed, place), F.lit(len(choices))).cast("int") + 1, F.lit(1))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def redraw(entity: Column, seed: Column, extra: Column) -> Column:
    """Each letter and digit replaced by one of its own kind, then ``extra`` more letters or digits; other characters stay."""

    def swap(place: Column) -> Column:
        char = F.substr(entity, place, F.lit(1))
        options = [F.when(F.contains(F.lit(a), char), pick(a, seed, place)) for a in ALPHABETS]
        # Letters without an alphabet, and the dots and dashes that belong to them, become Latin letters in turn.
        latin = F.when(place % 2 == 0, pick(LETTERS[0], seed, place)).otherwise(pick(LETTERS[1], seed, place))
        other = F.when(char.rlike(r"[\p{L}\p{M}]"), F.when(char == F.lower(char), latin).otherwise(F.upper(latin))).otherwise(char)
        return F.coalesce(*options, other)

    drawn = F.array_join(F.transform(F.sequence(F.lit(1), F.length(entity)), swap), "")
    more = F.when(F.substr(entity, F.lit(-1)).rlike(r"\p{N}"), pick(DIGITS, seed, -extra)).otherwise(pick(LETTERS[0] + LETTERS[1], seed, -extra))
    return F.when(extra > 0, F.concat(drawn, F.repeat(more, extra))).otherwise(drawn)


def by_kind(entity: Column, **of_kind: Column) -> Column:
    """The value for the kind of entity that a mention is: email, person, ip, hex, or number for all others."""
    return (
        F.when(F.contains(entity, F.lit("@")), of_kind["email"])
        .when(entity.rlike(rf"^(?:{TITLE})\.? "), of_kind["person"])
        .when(entity.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), of_kind["ip"])
        .when(entity.rlike(r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"), of_kind["hex"])
        .otherwise(of_kind["number"])
    )


def identity(mention: Column) -> Column:
    """What all mentions of one entity have in common; persons are marked, so that names and other entities never meet."""
    family = F.concat(F.lit(PERSON), F.lower(F.substring_index(mention, " ", -1)))
    plain = F.when(mention.rlike(KEY), mention).otherwise(F.regexp_replace(mention, SEPARATORS, ""))
    return by_kind(mention, email=F.lower(mention), person=family, ip=mention, hex=F.lower(mention), number=plain)


def replace_identity(entity: Column, attempt: Column, secret: str) -> Column:
    """The surrogate of an identity, as an identity."""
    extra = F.greatest(F.lit(0), attempt - SAME_LENGTH)

    def draw(seed: Column) -> Column:
        part = lambda n, size: F.pmod(F.xxhash64(seed, F.lit(n)), F.lit(size)).cast("string")
        address = F.concat_ws(".", (F.pmod(F.xxhash64(seed), F.lit(15)) + 240).cast("string"), part(1, 256), part(2, 256), part(3, 256))
        hexadecimal = F.substr(F.repeat(seed, (F.length(entity) / 64).cast("int") + 1), F.lit(1), F.length(entity))
        # A number keeps its prefix, a person the mark; of an e-mail address the name is drawn here and the host below.
        name = F.substring_index(entity, "@", 1)
        prefix = F.when(entity.startswith(PERSON), F.lit(PERSON)).otherwise(F.regexp_extract(entity, KEPT, 0))
        other = let(prefix, lambda kept: F.concat(kept, redraw(F.substr(name, F.length(kept) + 1), seed, extra)))
        return by_kind(entity, email=other, person=other, ip=address, hex=hexadecimal, number=other)

    host = F.substring_index(entity, "@", -1)
    domain = let(F.sha2(F.concat_ws("|", F.lit(secret), host), 256), lambda seed: redraw(F.substring_index(host, ".", 1), seed, F.lit(0)))
    drawn = let(F.sha2(F.concat_ws("|", F.lit(secret), entity, attempt.cast("string")), 256), draw)
    return F.concat(drawn, F.when(F.contains(entity, F.lit("@")), F.concat(F.lit("@"), domain, F.lit(".example"))).otherwise(F.lit("")))


def surrogate(mention: Column, attempt: Column, secret: str) -> Column:
    """The replacement of one mention: its entity's surrogate, written as the mention is."""

    def person(new: Column) -> Column:
        words = F.split(mention, " ")
        female, given_name = F.regexp_replace(words[0], r"\.$", "").isin(FEMALE_TITLES), F.xxhash64(F.lit(secret), F.lower(words[1]))

        def given(script: str) -> Column:
            choose = lambda names: F.element_at(F.array(*map(F.lit, names)), F.pmod(given_name, F.lit(len(names))).cast("int") + 1)
            return F.when(female, choose(GIVEN_NAMES[script, "female"])).otherwise(choose(GIVEN_NAMES[script, "male"]))

        cyrillic = F.element_at(words, -1).rlike(r"\p{IsCyrillic}")
        first = F.when(F.size(words) > 2, F.when(cyrillic, given("cyrillic")).otherwise(given("latin")))
        return F.concat_ws(" ", words[0], first, F.initcap(F.substr(new, F.lit(len(PERSON) + 1))))

    def number(own: Column, new: Column) -> Column:
        """The surrogate's characters between the mention's own separators."""

        def write(place: Column) -> Column:
            char, before = F.substr(mention, place, F.lit(1)), F.regexp_replace(F.substr(mention, F.lit(1), place), SEPARATORS, "")
            return F.when(char.rlike(SEPARATORS), char).otherwise(F.substr(new, F.length(before), F.lit(1)))

        spaced = F.array_join(F.transform(F.sequence(F.lit(1), F.length(mention)), write), "")
        longer = F.substr(new, F.length(own) + 1)  # if all surrogates of this length were taken
        return F.when(own == mention, new).otherwise(F.concat(spaced, longer))

    def write_as_mentioned(own: Column, new: Column) -> Column:
        cased = F.when(mention == F.upper(mention), F.upper(new)).otherwise(new)
        return by_kind(mention, email=cased, person=person(new), ip=new, hex=cased, number=number(own, new))

    return let(identity(mention), lambda own: let(replace_identity(own, attempt, secret), lambda new: write_as_mentioned(own, new)))


def settle_collisions(entities: DataFrame, secret: str) -> DataFrame:
    """(entity, attempt) for identities whose first surrogate is taken; ``entities`` holds each identity once."""
    drawn = entities.withColumn("attempt", F.lit(0)).checkpoint()
    while True:
        told = drawn.withColumn("surrogate", replace_identity(F.col("entity"), F.col("attempt"), secret))
        owners = told.groupBy("surrogate").agg(F.min(F.struct(F.col("attempt"), F.col("entity"))).alias("owner"), F.count("*").alias("n"))
        real = entities.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        taken = owners.join(real, "surrogate", "left").where("n > 1 or real")
        lost = told.join(taken, "surrogate").where(F.col("real") | (F.col("entity") != F.col("owner.entity"))).select("entity", F.lit(1).alias("again"))
        lost = lost.checkpoint()
        if lost.isEmpty():
            return drawn.where("attempt > 0").select("entity", "attempt")
        again = F.col("attempt") + F.coalesce("again", F.lit(0))
        drawn = drawn.join(lost, "entity", "left").select("entity", again.alias("attempt")).checkpoint()


def replace_private_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of replaced mentions in ``n_entities``.

    Null and empty texts stay as they are. Found are e-mail and IPv4 addresses, phone,
    card, account and social-security numbers, access keys, and persons after a title.
    Only distinct entities are shuffled; texts move only if a surrogate had to be drawn
    again, and then to meet the list of such entities.
    """
    ensure_checkpoints(docs.sparkSession)
    mentions = docs.select(F.explode(entities_of(F.col(text))).alias("form"))
    entities = mentions.select(identity(F.col("form")).alias("entity")).distinct().checkpoint()
    redrawn = settle_collisions(entities, secret).checkpoint()
    kept = [c for c in docs.columns if c != "n_entities"]
    found, attempts = docs.select(*kept), F.lit(None).cast("map<string,int>")
    if not redrawn.isEmpty():
        row = [F.col(key).alias("__key"), F.xxhash64(text).alias("__text")]
        own = docs.select(*row, F.explode(F.array_distinct(F.transform(entities_of(F.col(text)), identity))).alias("entity")).distinct()
        own = own.join(redrawn, "entity").groupBy("__key", "__text").agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("__attempts"))
        same = F.col(key).eqNullSafe(F.col("__key")) & (F.xxhash64(text) == F.col("__text"))
        found, attempts = found.join(own, same, "left"), F.col("__attempts")
    found = found.withColumns({"__found": entities_of(F.col(text)), "__tries": attempts})
    tries = lambda entity: F.coalesce(F.element_at("__tries", identity(entity)), F.lit(0))
    between = F.split(text, ENTITY, -1)
    made = F.transform("__found", lambda entity: surrogate(entity, tries(entity), secret))
    joined = F.array_join(F.flatten(F.transform(F.arrays_zip(between.alias("a"), made.alias("b")), lambda p: F.array(p["a"], p["b"]))), "")
    replaced = F.when(F.size("__found") > 0, joined).otherwise(F.col(text))
    columns = [replaced.alias(c) if c == text else F.col(c) for c in kept]
    return found.select(*columns, F.coalesce(F.when(F.col("__found").isNotNull(), F.size("__found")), F.lit(0)).alias("n_entities"))

"""Replace personal data by surrogates: keyed, consistent, and of the same type and format.

The same person, address or number gets the same surrogate in every document,
however it is punctuated; two different ones never share a surrogate, and no
surrogate equals a value that occurs in the corpus. Everything is drawn from a
keyed hash, so no table of originals has to be kept or joined to the texts.

Where two values draw the same surrogate, one of them draws again. Those few
values and their number of draws are the only thing joined back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import small_or_shuffled, stored

#: Titles that tell the gender of the name after them.
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"]
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"]
#: Titles of anyone.
OPEN_TITLES = ["Dr", "Doctor", "Prof", "Professor"]
TITLES = "|".join(FEMALE_TITLES + MALE_TITLES + OPEN_TITLES)
#: What passwords, tokens and keys are announced by.
LABELS = "(?i:password|passwd|pwd|secret|token|api[_-]?key)"
NAME = r"\p{Lu}[\p{L}'’-]+"
#: Phone numbers: international ones, North American ones, and those that begin with 0, in groups. Digits
#: without any punctuation are no phone number, as most of them are amounts and ids.
PHONES = [r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
          r"(?<![\w.+-])(?:1[ .-]?)?(?:\(\d{3}\)[ .-]?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}(?!\w|[.-]\d)",
          r"(?<![\w.+-])(?:\(0\d{1,4}\)[ ./-]?|0[1-9]\d{1,3}[ /-])\d{3,4}[ -]?\d{3,5}(?!\w|[.-]\d)",
          r"(?<![\w.+-])0[1-9](?: \d{4} \d{4}|(?:[ .-]\d{2}){4})(?!\w|[.-]\d)"]
#: What counts as personal data, by kind; the first kind that matches wins.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "card": r"(?<![\w.])\d{4}([ -]?)\d{4}(?:[ -]?)\d{4}(?:[ -]?)\d{4}(?!\w)",
    "phone": "|".join(PHONES),
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "ip6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:(?:[0-9A-Fa-f]{1,4}:){2,6}|(?i:fe80|f[cd][0-9a-f]{2}):)(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])",
    "number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "key": r"\bAKIA[0-9A-Z]{16}\b",
    # after a colon or equals sign up to the next blank or quote, at least eight characters or one that is no letter; after a blank only long words
    "secret": rf"(?<={LABELS}[\"']?[ \t]{{0,2}}[=:][ \t]{{0,2}}[\"']?)(?:(?=[A-Za-z]*[^\sA-Za-z\"'.,;:!?)])[^\s\"']{{3,}}|[^\s\"']{{7,}})[^\s\"'.,;:!?)]"
              rf"|\b(?<={LABELS}[ =:\"']{{1,5}})[0-9A-Za-z]{{8,}}",
    "name": rf"\b(?:{TITLES})\b\.? {NAME}(?: {NAME})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Syllables that surrogate names are built from.
SYLLABLES = ["ba", "be", "bo", "da", "de", "do", "fa", "fe", "ga", "ka", "ke", "la", "le", "li", "lo", "ma",
             "me", "mi", "mo", "na", "ne", "no", "pa", "pe", "ra", "re", "ri", "ro", "sa", "se", "ta", "ve"]
#: Letters of other scripts for the Latin ones of a drawn name.
LATIN, CYRILLIC, GREEK = "abdefgiklmnoprstvu", "абдефгиклмнопрствю", "αβδεφγικλμνοπρστβυ"

#: What every mention has; texts without it, nearly all, are not searched any further.
HINT = rf"[@0-9]|\b(?:{TITLES})\b|AKIA|{LABELS}"


def mentions_in(text: Column) -> Column:
    """All mentions of personal data, in order; null where the text shows no hint of any."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def kind_of(mention: Column) -> Column:
    """The kind of a mention; a secret is what has no other form."""
    found = F.lit("secret")
    for kind in reversed([k for k in PATTERNS if k != "secret"]):
        found = F.when(mention.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(found)
    return found


def names_in(mentions: Column) -> Column:
    """The (kind, value) of all names after a title, as `units_of` gives them."""
    titled = F.filter(mentions, lambda m: m.rlike(f"^(?:{PATTERNS['name']})$"))
    return F.flatten(F.transform(titled, lambda m: units_of_kind(m, F.lit("name"))))


def pattern_with(names: Column) -> Column:
    """A pattern that also finds these names without a title."""
    return F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}_])(?=\p{Lu})(?iu:"), F.array_join(F.array_distinct(names["value"]), "|"), F.lit(r")(?![\p{L}\p{N}_])"))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def units_of(mention: Column) -> Column:
    """The values of a mention that get surrogates: (kind, value) without punctuation and case where they carry nothing."""
    return bound(kind_of(mention), lambda kind: units_of_kind(mention, kind))


def units_of_kind(mention: Column, kind: Column) -> Column:
    one = lambda value: F.array(F.struct(kind.alias("kind"), value.alias("value")))
    gender = F.when(mention.rlike(rf"^(?:{'|'.join(FEMALE_TITLES)})\b"), "f").when(mention.rlike(rf"^(?:{'|'.join(MALE_TITLES)})\b"), "m").otherwise("x")
    names = F.split(F.regexp_replace(mention, r"^\S+ ", ""), " ")
    last = F.size(names) - 1
    parts = F.transform(names, lambda n, i: F.struct(F.when(i < last, F.concat(F.lit("given-"), gender)).otherwise("family").alias("kind"),
                                                     F.lower(n).alias("value")))
    return (F.when(kind == "name", parts).when(kind.isin("phone", "card", "number"), one(digits(mention)))
            .when(kind == "email", one(F.lower(mention))).otherwise(one(mention)))


def byte_at(stream: Column, i: Column | int) -> Column:
    """The i-th number from 0 to 65535 of a hash in hexadecimal digits, beginning again at its end."""
    return F.conv(F.substring(stream, (F.lit(i) * 4) % 60 + 1, F.lit(4)), 16, 10).cast("int")


def scrambled(text: Column, stream: Column, draw: Column, letters: Column | int = 26) -> Column:
    """Other letters and digits in the same places. A leading zero stays one; later draws change the other zeros too."""
    def one(c: Column, i: Column) -> Column:
        n = byte_at(stream, i) + i
        turn = lambda first, size: F.char(F.lit(first) + (F.ascii(c) - first + n) % size)
        return (F.when((draw > 0) & (i > 0) & c.between("0", "9"), turn(48, 10)).when(c.between("1", "9"), turn(49, 9)).when(c.between("a", "z"), turn(97, letters))
                .when(c.between("A", "Z"), turn(65, letters)).otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), one), "")


def with_check_digit(number: Column) -> Column:
    """The number with its last digit set so that the whole passes the check of card numbers."""
    body = F.split(F.substring(number, F.lit(1), F.length(number) - 1), "")
    doubled = lambda d: F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)
    total = F.aggregate(F.transform(body, lambda c, i: F.when((F.size(body) - i) % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int"))),
                        F.lit(0), lambda s, d: s + d)
    return F.concat(F.array_join(body, ""), ((10 - total % 10) % 10).cast("string"))


def drawn_name(kind: Column, value: Column, stream: Column, draw: Column) -> Column:
    """A name in the script of the original, with an ending that fits its gender; later draws are longer."""
    table = F.array(*[F.lit(s) for s in SYLLABLES])
    stem = F.array_join(F.transform(F.sequence(F.lit(0), draw + 2), lambda i: F.element_at(table, byte_at(stream, i) % len(SYLLABLES) + 1)), "")
    name = F.concat(stem, F.when(kind == "given-f", "na").when(kind == "given-m", "no").otherwise("n"))
    return F.initcap(F.when(value.rlike(r"\p{IsCyrillic}"), F.translate(name, LATIN, CYRILLIC))
                     .when(value.rlike(r"\p{IsGreek}"), F.translate(name, LATIN, GREEK)).otherwise(name))


def surrogate(kind: Column, value: Column, draw: Column, key: str) -> Column:
    """The value that stands for `value` at this draw."""
    return bound(F.sha2(F.concat_ws("|", F.lit(key), kind, value, draw.cast("string")), 256), lambda stream: stand_in(kind, value, draw, stream))


def stand_in(kind: Column, value: Column, draw: Column, stream: Column) -> Column:
    kept = F.when(kind == "phone", F.when(value.startswith("1"), 1).otherwise(2)).when(kind == "key", 4).when(kind == "card", 1).otherwise(0)
    tail = F.substring(value, kept + 1, F.length(value))
    hexadecimal = F.when(value.rlike("^([0-9a-f:]+|[0-9A-F:]+)$"), 6).otherwise(26)
    number = F.concat(F.substring(value, F.lit(1), kept), scrambled(tail, stream, draw))
    # an address of few or no letters and digits has few others of its length: late draws are longer
    longer = F.translate(F.substring(stream, F.lit(1), F.greatest(draw - 3, F.lit(0))), "0123456789", "ghijklmnop")
    host = F.regexp_extract(value, r"^(.*)(\.[a-z]+)$", 1)
    return (F.when(kind == "email", F.concat(longer, scrambled(host, stream, draw), F.regexp_extract(value, r"(\.[a-z]+)$", 1)))
            .when(kind == "card", bound(number, with_check_digit)).when(kind.isin("phone", "key", "number"), number)
            .when(kind == "ip", F.concat_ws(".", *[(byte_at(stream, i) % 254 + 1).cast("string") for i in range(4)]))
            .when(kind.isin("secret", "ip6"), scrambled(value, stream, draw, hexadecimal))
            .otherwise(drawn_name(kind, value, stream, draw)))


def rendered(mention: Column, names: Column, draws: Column | None, key: str) -> Column:
    """The mention with its surrogates, in its own punctuation and case. `names` are those with a title in the same text."""
    def new(unit: Column) -> Column:
        draw = F.lit(0) if draws is None else F.coalesce(F.element_at(draws, F.concat_ws("|", unit["kind"], unit["value"])), F.lit(0))
        return F.struct(unit["kind"].alias("kind"), surrogate(unit["kind"], unit["value"], draw, key).alias("value"))

    untitled = F.slice(F.filter(names, lambda n: n["value"] == F.lower(mention)), 1, 1)
    units = F.when(F.size(untitled) > 0, untitled).otherwise(units_of(mention))
    return bound(F.transform(units, new), lambda units: written_like(mention, units))


def written_like(mention: Column, units: Column) -> Column:
    kind, first, new = units[0]["kind"], units[0]["value"], units["value"]
    refilled = F.aggregate(F.split(mention, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
                           lambda s, c: F.when(c.between("0", "9"), F.struct(F.concat(s["text"], F.substring(first, s["next"], F.lit(1))).alias("text"),
                                                                             (s["next"] + 1).alias("next")))
                           .otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))))["text"]
    return (F.when(kind.isin("phone", "card", "number"), refilled)
            .when(kind == "email", F.when(mention == F.upper(mention), F.upper(first)).otherwise(first))
            .when(kind.isin("ip", "ip6", "key", "secret"), first)
            .otherwise(F.concat(F.regexp_extract(mention, r"^(\S+ )", 1), F.array_join(new, " "))))


def settled_draws(units: DataFrame, key: str) -> DataFrame:
    """(kind, value, draw): draws after which all surrogates differ from each other and from all originals."""
    draws = stored(units.select("kind", "value").distinct().withColumn("draw", F.lit(0)), "surrogate-draws")
    while True:
        drawn = draws.withColumn("new", F.lower(surrogate(F.col("kind"), F.col("value"), F.col("draw"), key)))
        first = drawn.groupBy("kind", "new").agg(F.min("value").alias("holder"), F.count(F.lit(1)).alias("n"))
        real = draws.select("kind", F.lower("value").alias("new"), F.lit(True).alias("real")).distinct()
        clashes = first.join(real, ["kind", "new"], "left").where("n > 1 or real").select("kind", "new", "holder", "real")
        again = drawn.join(clashes, ["kind", "new"]).where("real or value != holder").select("kind", "value", F.lit(1).alias("more"))
        again = stored(again, "surrogate-clashes")
        if again.isEmpty():
            return draws
        draws = stored(draws.join(again, ["kind", "value"], "left").select(
            "kind", "value", (F.col("draw") + F.coalesce("more", F.lit(0))).alias("draw")), "surrogate-draws")


def replace_personal_data(docs: DataFrame, key: str, *, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """The input's columns with personal data in `text` replaced, and the number of replaced mentions.

    Found are mail and IP addresses, international and national phone numbers,
    card and social security numbers, access keys, passwords and tokens after
    their label, and names after a title, which are then replaced wherever the
    same text has them. Texts without any, also empty and null ones, stay as they
    are. A column of the input named like `count` is replaced.
    """
    docs = docs.drop(count)
    found = docs.select(F.xxhash64(text).alias("of"), F.explode(mentions_in(F.col(text))).alias("mention"))
    units = stored(found.select("of", F.explode(units_of(F.col("mention"))).alias("unit")).select("of", "unit.*").distinct(), "personal-data")
    redrawn = settled_draws(units, key).where("draw > 0")
    draws = None
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row")
    rows = docs.select(row, F.col(text).alias("__text"))
    if not redrawn.isEmpty():
        unit = F.concat_ws("|", "kind", "value")
        by_text = stored(units.join(redrawn, ["kind", "value"]).groupBy("of").agg(
            F.map_from_entries(F.collect_list(F.struct(unit, "draw"))).alias("draws")), "redrawn-surrogates")
        rows = rows.join(small_or_shuffled(by_text), F.xxhash64("__text") == F.col("of"), "left")
        draws = F.coalesce("draws", F.create_map().cast("map<string,int>"))
    parts = rows.withColumn("__found", mentions_in(F.col("__text"))).withColumn("__names", names_in(F.col("__found")))
    named = F.size("__names") > 0
    parts = parts.withColumn("__pattern", F.when(named, pattern_with(F.col("__names"))).otherwise(ANY)).withColumn(
        "__found", F.when(named, F.regexp_extract_all("__text", F.col("__pattern"), F.lit(0))).otherwise(F.col("__found")))
    between = F.split("__text", F.col("__pattern"), -1)
    rebuilt = F.array_join(F.zip_with(between, "__found", lambda plain, mention: F.concat(
        F.coalesce(plain, F.lit("")), F.coalesce(rendered(mention, F.col("__names"), draws, key), F.lit("")))), "")
    new = F.when(F.size("__found") > 0, rebuilt).otherwise(F.col("__text"))
    out = parts.select("__row", new.alias("__new"), F.greatest(F.coalesce(F.size("__found"), F.lit(0)), F.lit(0)).alias("__n"))
    return out.select(*[(F.col("__new") if c == text else F.col("__row")[c]).alias(c) for c in docs.columns], F.col("__n").alias(count))

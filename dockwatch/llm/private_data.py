"""Replace personal data and secrets by surrogates of the same kind and format.

Every distinct entity gets one surrogate for the whole corpus, drawn from a
keyed digest: mentions that mean the same (a phone number with or without
spaces, a name with and without title) stay the same, and different ones stay
different, because surrogates that meet each other or a real entity are drawn
again. Names keep their script and the gender that their title tells; digits
stay digits, letters stay letters, and separators stay where they are.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.session import checkpoint_root

#: Titles that introduce a name, by the gender they tell.
TITLES = {"f": "Mrs|Ms|Miss|Mme|Mlle|Frau|Sra|Srta|Señora|Doña|Signora|г-жа|госпожа|κα|κυρία",
          "m": "Mr|Monsieur|Herr|Sr|Señor|Don|Signor|г-н|господин|κος|κύριος", "": "Dr|Prof|Professor"}
_TITLE = "|".join(TITLES.values())
_NAME = r"\p{Lu}[\p{L}'-]{1,64}+(?![\p{L}'-])"

#: Patterns by kind, in the order in which they are tried. Every repetition has an end, as
#: host names, keys and family names have, so that no text can exhaust the stack of the pattern matcher.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,126}\p{L}{2,63}+",
    "secret": r"\b(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{30,1024}|sk-[A-Za-z0-9_-]{20,1024}|xox[abpr]-[A-Za-z0-9-]{10,1024}|[0-9a-f]{32,1024}|[0-9A-F]{32,1024})\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    "number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|(?<!\d)\(\d{2,4}\) ?\d{3,4}[ .-]?\d{3,4}|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
    "name": rf"(?<!\p{{L}})(?:{_TITLE})\.? {_NAME}(?: {_NAME}){{0,2}}",
}
ANY = "|".join(KINDS.values())

#: Kinds whose mentions are the same if their digits are.
BY_DIGITS = ("card", "number", "phone")

#: Syllables and endings of invented names, by script. Surrogates of women end as in the first list, of men as in the second.
SOUNDS = {
    "latin": ("ba be bi da de di fa fe ga ge ka ke ki la le li ma me mi na ne ni ra re ri sa se si ta te ti va ve vi".split(), "la na ra ta".split(), "rd s n l".split()),
    "cyrillic": ("ба бе би да де ди га ге ка ке ки ла ле ли ма ме ми на не ни ра ре ри са се си та те ти ва ве ви".split(), "ла на ра та".split(), "р д н л".split()),
    "greek": ("βα βε βι δα δε δι γα γε κα κε κι λα λε λι μα με μι να νε νι ρα ρε ρι σα σε σι τα τε τι".split(), "λα να ρα τα".split(), "ς ν ρ ξ".split()),
}

#: After so many draws a surrogate becomes longer, so that no format can run out.
SAME_LENGTH_DRAWS = 6


def _kind(mention: Column) -> Column:
    out = F.when(F.lit(False), "")
    for kind, pattern in KINDS.items():
        out = out.when(mention.rlike(f"^(?:{pattern})$"), F.lit(kind))
    return F.coalesce(out, F.lit("name"))


def _identity(kind: Column, value: Column) -> Column:
    """What mentions of one entity have in common."""
    # Upper case first: Strauß and STRAUSS are one name. Spark would leave it out if nothing stood between the two.
    return F.when(kind.isin(*BY_DIGITS), F.regexp_replace(value, r"\D", "")).when(kind.isin("email", "name"), F.lower(F.concat(F.upper(value), F.lit("")))).otherwise(value)


def _names(mention: Column) -> Column:
    """The words of a name, without its title."""
    return F.split(F.regexp_replace(mention, rf"^(?:{_TITLE})\.? ", ""), " ")


def _pick(choices: list[str] | str, number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), (number % len(choices) + 1).cast("int"))


def _scrambled(value: Column, keep: Column, random) -> Column:
    """Each letter and digit from ``keep`` characters on replaced by another of its sort; hexadecimal text stays so."""
    hexadecimal = value.rlike("^[0-9a-f]+$|^[0-9A-F]+$")

    def letter(i: Column) -> Column:
        c, r = F.substr(value, i, F.lit(1)), random(i)
        return (F.when(i <= keep, c).when(c.rlike("[0-9]"), _pick("0123456789", r))
                .when(hexadecimal & c.rlike("[a-f]"), _pick("abcdef", r)).when(hexadecimal & c.rlike("[A-F]"), _pick("ABCDEF", r))
                .when(c.rlike(r"\p{IsCyrillic}"), _pick("абвгдежзиклмнопрст", r)).when(c.rlike(r"\p{IsGreek}"), _pick("αβγδεζηθικλμνξοπρστ", r))
                .when(c.rlike(r"\p{Lu}"), _pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", r)).when(c.rlike(r"\p{L}"), _pick("abcdefghijklmnopqrstuvwxyz", r)).otherwise(c))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), letter), "")


def _surrogate(key: str) -> Column:
    """A surrogate for the columns ``kind``, ``identity``, ``gender`` and ``draw``."""
    kind, value, draw = F.col("kind"), F.col("identity"), F.col("draw")
    digest = F.concat(*[F.sha2(F.concat_ws("\n", F.lit(key), kind, value, draw.cast("string"), F.lit(str(n))), 512) for n in range(2)])
    random = lambda i: F.conv(F.substr(digest, F.pmod(i * 4, F.lit(252)) + 1, F.lit(4)), 16, 10).cast("long")
    longer = F.greatest(draw - SAME_LENGTH_DRAWS, F.lit(0))

    def name(script: str) -> Column:
        sounds, woman, man = SOUNDS[script]
        start = F.array_join(F.transform(F.sequence(F.lit(1), longer + 3), lambda i: _pick(sounds, random(i))), "")
        end = F.when(F.col("gender") == "f", _pick(woman, random(F.lit(60)))).when(F.col("gender") == "m", _pick(man, random(F.lit(60)))).otherwise(_pick(sounds, random(F.lit(60))))
        return F.concat(start, end)

    octet = lambda part, i: (F.when(F.length(part) == 3, 100 + random(i) % 155).when(F.length(part) == 2, 10 + random(i) % 90).otherwise(1 + random(i) % 9)).cast("string")
    address = F.array_join(F.transform(F.split(value, r"\."), octet), ".")
    prefix = F.length(F.regexp_extract(value, r"^(AKIA|ASIA|gh[pousr]_|sk-|xox[abpr]-)", 1))
    tail = F.regexp_extract(value, r"\.\p{L}+$", 0)
    more = F.repeat(F.lit("7"), longer.cast("int"))
    return (F.when(kind == "name", F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(value.rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin")))
            .when(kind == "ip", address)
            .when(kind == "email", F.concat(more, _scrambled(F.substr(value, F.lit(1), F.length(value) - F.length(tail)), F.lit(0), random), tail))
            .when(kind == "secret", F.concat(_scrambled(value, prefix, random), more))
            .when(kind == "account", F.concat(_scrambled(value, F.lit(2), random), more))
            .otherwise(F.concat(_scrambled(value, F.lit(1), random), more)))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, identity, surrogate) for distinct ``kind`` and ``identity`` with a ``gender``; no two are equal and none is a real entity."""
    checkpoint_root(entities.sparkSession)
    real = entities.select("kind", F.col("identity").alias("surrogate"))
    done, open_ = None, entities.withColumn("draw", F.lit(0))
    while True:
        drawn = open_.withColumn("surrogate", _surrogate(key))
        taken = real if done is None else real.union(done.select("kind", "surrogate"))
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate").agg(F.min("identity").alias("identity"))
        free = free.select("kind", "identity", "surrogate").checkpoint()
        done = free if done is None else done.union(free)
        open_ = open_.join(free, ["kind", "identity"], "left_anti").withColumn("draw", F.col("draw") + 1).checkpoint()
        if open_.isEmpty():
            return done


def _rendered(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the mention's own format."""
    digits = lambda text: F.length(F.regexp_replace(text, r"\D", ""))
    place = lambda i: F.when(F.substr(mention, i, F.lit(1)).rlike(r"\d"), F.substr(surrogate, digits(F.substr(mention, F.lit(1), i)), F.lit(1))).otherwise(F.substr(mention, i, F.lit(1)))
    spaced = F.concat(F.array_join(F.transform(F.sequence(F.lit(1), F.length(mention)), place), ""), F.substr(surrogate, digits(mention) + 1))
    cased = F.when((mention == F.upper(mention)) & (F.length(mention) > 1), F.upper(surrogate)).otherwise(F.initcap(surrogate))
    return F.when(kind.isin(*BY_DIGITS), spaced).when(kind == "name", cased).otherwise(surrogate)


def replace_private_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``; all other columns and rows stay.

    Finds e-mail and IP addresses, keys and tokens, bank accounts, card, identity
    and phone numbers, and names after a title. Once a text names somebody
    with a title, the name's words are replaced wherever they stand in it. The
    same ``key`` gives the same surrogates over the same corpus; whoever has it can find out who is meant, so
    without one a new secret is drawn that nobody keeps. A text without private
    data comes back unchanged, a null text as null. A column ``n_replaced`` is replaced.
    """
    key = key or token_hex(32)
    # What a text needs depends on the text alone, so copies share one entry.
    marks = [F.xxhash64("text").alias("_h1"), F.xxhash64("text", F.lit(1)).alias("_h2")]
    found = docs.select(*marks, F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), 0)).alias("mentions")).where(F.size("mentions") > 0).distinct()
    single = found.select("_h1", "_h2", F.explode("mentions").alias("mention")).withColumn("kind", _kind(F.col("mention")))
    gender = F.when(F.col("mention").rlike(rf"^(?:{TITLES['f']})\.? "), "f").when(F.col("mention").rlike(rf"^(?:{TITLES['m']})\.? "), "m")
    words = F.when(F.col("kind") == "name", _names(F.col("mention"))).otherwise(F.array("mention"))
    parts = single.select("_h1", "_h2", "kind", gender.alias("title"), F.size(words).alias("n"), F.posexplode(words).alias("at", "value"))
    # The last of several words is a family name and tells no gender.
    parts = parts.select("_h1", "_h2", "kind", "value", _identity(F.col("kind"), F.col("value")).alias("identity"), F.when(F.col("at") < F.col("n") - 1, F.col("title")).alias("gender"))
    checkpoint_root(docs.sparkSession)
    parts = parts.checkpoint()
    table = surrogates(parts.groupBy("kind", "identity").agg(F.min("gender").alias("gender")), key)
    entry = F.struct(F.concat_ws(":", "kind", "identity").alias("key"), F.col("surrogate").alias("value"))
    known = parts.join(table, ["kind", "identity"]).groupBy("_h1", "_h2").agg(
        F.map_from_entries(F.collect_set(entry)).alias("_map"), F.collect_set(F.when(F.col("kind") == "name", F.col("value"))).alias("_names"))

    named = F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), F.array_join(F.array_union("_names", F.transform("_names", F.upper)), "|"), F.lit(r")(?!\p{L})"))
    pattern = F.when(F.size("_names") > 0, named).otherwise(F.lit(ANY))

    def replaced(mention: Column) -> Column:
        kind = _kind(mention)
        look_up = lambda kind, value: _rendered(value, kind, F.try_element_at("_map", F.concat_ws(":", kind, _identity(kind, value))))
        title = F.regexp_extract(mention, rf"^(?:{_TITLE})\.? ", 0)
        name = F.concat(title, F.array_join(F.transform(_names(mention), lambda word: F.coalesce(look_up(F.lit("name"), word), word)), " "))
        return F.when(kind == "name", name).otherwise(look_up(kind, mention))

    mentions = F.transform(F.regexp_extract_all("text", pattern, 0), lambda mention: F.coalesce(replaced(mention), mention))
    between = F.split("text", pattern, -1)
    text = F.array_join(F.zip_with(between, mentions, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    has = F.col("_map").isNotNull()
    columns = [c for c in docs.columns if c != "n_replaced"]
    return docs.select(*columns, *marks).join(known, ["_h1", "_h2"], "left").select(
        *[F.when(has, text).otherwise(F.col("text")).alias("text") if c == "text" else c for c in columns],
        F.when(has, F.size(mentions)).otherwise(0).alias("n_replaced"))

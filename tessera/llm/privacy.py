"""Surrogates for personal data.

Names, addresses, numbers and secrets in a text are replaced by made-up values of
the same kind and format.  The same value gets the same surrogate in every text,
different values get different ones, and without the secret key nobody can tell
which value a surrogate stands for.

Names are found by a title before them ("Mr. John Smith") and then replaced
wherever the same text has them, with or without a title.  Names that a text never
gives with a title are not detected.

Everything is done by Spark's own functions.  Texts without personal data pass
through untouched; of the others only the values found are shuffled, and their
texts once.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import stored

#: Letters and digits of addresses; scripts written without spaces would run into them.
_MAIL = r"\p{IsLatin}\p{IsCyrillic}\p{IsGreek}0-9"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_LETTER = r"[\p{L}\p{M}]"
#: Parts joined by a hyphen or an apostrophe; the ending of "Smith's" is not part of the name.
_JOINED = rf"['’-](?!s?(?!{_LETTER})){_LETTER}++"
_NAME = rf"\p{{Lu}}(?:{_LETTER}++(?:{_JOINED}){{0,30}}+|(?:{_JOINED}){{1,30}}+)"
#: Titles by which names are found, and the gender they tell.
MALE = r"(?:Mr|Herr|Monsieur|Señor|Sr|г-н)"
FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа)"
#: Titles of all; the surrogates of first names after them are male.
EITHER = r"(?:Dr|Prof)"
_TITLE = rf"(?:{MALE}|{FEMALE}|{EITHER})"
_CARD = r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}"
#: Eight groups, or fewer around two colons; the first is full, unlike in times and code.
_LONG_ADDRESS = r"[0-9A-Fa-f]{4}:(?:(?:[0-9A-Fa-f]{1,4}:){6}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){0,5}(?::[0-9A-Fa-f]{1,4}){1,6})"
_SECRET = r"(?i:password|passwd|secret|api_key|token)\s{0,2}[=:]\s{0,2}[\"']?"

#: What counts as personal data.
PATTERN = r"(?:(?<![A-Za-z])|(?=\+))(?:%s)" % "|".join(
    [
        rf"(?<![{_MAIL}._%+-])[{_MAIL}._%+-]++@(?:[{_MAIL}-]{{1,63}}\.){{1,8}}(?:xn--[a-z0-9-]{{1,59}}|[{_MAIL}&&[^0-9]]{{2,24}})",  # e-mail
        r"\+1 ?\(\d{3}\) ?\d{3}-\d{4}(?!\d)",  # telephone
        r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
        r"(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?!\w)",
        rf"(?<![\w.-])(?:{_CARD})(?![\w-])",  # payment card
        r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",  # social security
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",  # bank account
        rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",  # network address
        rf"(?<![\w:.]){_LONG_ADDRESS}(?![\w:])",
        r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",  # access key
        rf"(?<!\w){_SECRET}[^\s\"']{{6,}}+",  # password or token
        rf"(?<!\p{{L}}){_TITLE}\.? {_NAME}(?: {_NAME})?",  # name after a title
    ]
)

#: After so many tries a kind of fixed length, such as network addresses, has more
#: members than surrogates.  Surrogates of all other kinds grow until each is free.
MOST_TRIES = 50

#: Telephone numbers grow only after so many tries, since most have a usual length.
SAME_LENGTH_TRIES = 10

#: Syllables of made-up names.
_LATIN = "ba be da de fa ga ka la le li lo ma me mi mo na ne ni no pa ra re ri ro sa se si ta te va vi".split()
_CYRILLIC = "ба бе да де фа га ка ла ле ли ло ма ме ми мо на не ни но па ра ре ри ро са се си та те ва ви".split()


def _parts(entity: Column) -> Column:
    """An entity as parts of a kind each; parts of kind ``keep`` stay as they are."""
    part = lambda kind, value: F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), value.alias("value"))
    group = lambda pattern, n: F.regexp_extract(entity, pattern, n)
    secret, name = rf"(?s)^({_SECRET})(.*)$", rf"^({_TITLE}\.? )({_NAME})(?:( )({_NAME}))?$"
    sex = F.when(entity.rlike(rf"^{FEMALE}\.? "), "f").otherwise("m")
    script = F.when(entity.rlike(r"\p{IsCyrillic}+$"), "cyrillic").otherwise("latin")
    # Latin surnames are the same for all; others are inflected by gender.
    named = lambda place: F.when((script == "latin") & F.lit(place == "last"), "last latin").otherwise(F.concat_ws(" ", F.lit(place), sex, script))
    kind = (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(r"^AKIA"), "key")
        .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "address")
        .when(entity.rlike(rf"^{_LONG_ADDRESS}$"), "long address")
        .when(entity.rlike(r"^[A-Z]{2}\d\d"), "account")
        .when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "social")
        .when(entity.rlike(rf"^(?:{_CARD})$"), "card")
        .otherwise("phone")
    )
    return (
        F.when(entity.rlike(secret), F.array(part("keep", group(secret, 1)), part("secret", group(secret, 2))))
        .when(
            entity.rlike(name),
            F.when(group(name, 4) == "", F.array(part("keep", group(name, 1)), part(named("last"), group(name, 2))))
            .otherwise(
                F.array(
                    part("keep", group(name, 1)),
                    part(named("first"), group(name, 2)),
                    part("keep", group(name, 3)),
                    part(named("last"), group(name, 4)),
                )
            ),
        )
        .otherwise(F.array(part(kind, entity)))
    )


def _plain(kind: Column, value: Column) -> Column:
    """What is the same in all ways to write a value."""
    return F.when(kind.isin("phone", "card", "social", "account"), F.regexp_replace(value, "[^0-9A-Za-z]", "")).when(
        kind.isin("secret", "key", "address"), value
    ).otherwise(F.lower(value))


def _surrogate(kind: Column, plain: Column, key: str, attempt: int) -> Column:
    """A made-up value of a kind; another one for each attempt, and a longer one where the kind allows it."""
    digest = F.col("__digest")
    number = lambda i: F.conv(F.substr(digest, 2 * (i % 64) + 1, F.lit(2)), 16, 10).cast("int")
    letters = lambda alphabet, i: F.substr(F.lit(alphabet), number(i) % len(alphabet) + 1, F.lit(1))
    size = F.char_length(plain)

    def character(c: Column, i: Column) -> Column:
        small = F.when(F.col("__hex"), letters("abcdef", i)).otherwise(letters("abcdefghijklmnopqrstuvwxyz", i))
        return (
            F.when((kind == "phone") & (i < size - 10), c)  # country code
            .when((kind == "phone") & (i == size - 10), letters("23456789", i))
            .when((kind == "card") & (i == 0) | (kind == "account") & (i < 2) | (kind == "key") & (i < 4), c)
            .when(c.rlike("[0-9]"), letters("0123456789", i))
            .when(c.rlike("[a-z]"), small)
            .when(c.rlike("[A-Z]"), F.upper(small))
            .when((kind == "email") & c.rlike(r"\p{IsCyrillic}"), letters("абвгдежзиклмнопрстуфхцчшэюя", i))
            .when((kind == "email") & c.rlike(r"\p{L}"), small)
            .when(kind == "secret", letters("abcdefghijklmnopqrstuvwxyz0123456789", i))  # a kept sign would give it away
            .otherwise(c)
        )

    changed = lambda text: F.array_join(F.transform(F.split(text, ""), character), "")
    # A card number ends with a check digit over the others.
    digits = F.split(F.col("__body"), "")
    doubled = lambda d, i: F.when((F.size(digits) - i) % 2 == 1, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    total = F.aggregate(F.transform(digits, lambda d, i: doubled(d.cast("int"), i)), F.lit(0), lambda a, x: a + x)
    card = F.concat(F.col("__body"), ((10 - total % 10) % 10).cast("string"))
    # An account number has two check digits after its country: all of it, letters as
    # numbers from 10, the country last, leaves 1 when divided by 97.
    account = changed(plain)
    turned = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 2), F.lit("00"))
    value = F.transform(F.split(turned, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    rest = F.aggregate(value, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97)
    checked = F.concat(F.substring(account, 1, 2), F.lpad((98 - rest).cast("string"), 2, "0"), F.substr(account, F.lit(5)))
    syllable = lambda table, i: F.element_at(F.array(*map(F.lit, table)), number(F.lit(i)) % len(table) + 1)
    latin = F.concat(*[syllable(_LATIN, i) for i in range(3 + attempt)])
    cyrillic = F.concat(*[syllable(_CYRILLIC, i) for i in range(3 + attempt)])
    ending = (
        F.when(kind == "first f latin", F.concat(latin, F.lit("na"))).when(kind == "first m latin", F.concat(latin, F.lit("n")))
        .when(kind.startswith("last") & kind.endswith("latin"), F.concat(latin, syllable(_LATIN, 3 + attempt)))
        .when(kind == "first f cyrillic", F.concat(cyrillic, F.lit("на"))).when(kind == "first m cyrillic", F.concat(cyrillic, F.lit("н")))
        .when(kind == "last f cyrillic", F.concat(cyrillic, F.lit("кова"))).otherwise(F.concat(cyrillic, F.lit("ков")))
    )
    address = F.concat_ws(".", 1 + number(F.lit(0)) % 223, *[number(F.lit(i)) for i in (1, 2, 3)])
    more = lambda n: F.concat(F.lit(""), *[letters("0123456789", F.lit(63 - i)) for i in range(n)])
    email = F.concat(more(attempt), changed(F.regexp_replace(plain, r"\.[^.]+$", "")), F.lit(".example"))
    return (
        F.when(kind == "card", card).when(kind == "account", checked).when(kind == "address", address).when(kind == "email", email)
        .when(kind.rlike("^(first|last) "), ending).when(kind == "secret", F.concat(changed(plain), more(attempt)))
        .when(kind == "phone", F.concat(changed(plain), more(max(0, attempt - SAME_LENGTH_TRIES)))).otherwise(changed(plain))
    ), changed(F.substr(plain, F.lit(1), size - 1)), F.sha2(F.concat_ws("|", F.lit(key), kind, plain, F.lit(str(attempt))), 512)


def _made(values: DataFrame, key: str, attempt: int) -> DataFrame:
    kind, plain = F.col("kind"), F.col("plain")
    surrogate, body, digest = _surrogate(kind, plain, key, attempt)
    return (
        values.withColumn("__digest", digest).withColumn("__hex", (plain.rlike("^[0-9a-fA-F]+$") & (kind == "secret")) | (kind == "long address"))
        .withColumn("__body", body).withColumn("surrogate", surrogate).select("kind", "plain", "surrogate")
    )


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` for each distinct ``kind`` and ``plain`` value.

    No two values of a kind share one, and none is itself a value that occurs.
    Values whose surrogate is taken try again with another one.
    """
    left = values = stored(values.distinct(), "values")
    used, settled = values.select("kind", F.col("plain").alias("surrogate")), None
    for attempt in range(MOST_TRIES):
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("plain"))
        free = _made(left, key, attempt).join(used, ["kind", "surrogate"], "left_anti")
        good = stored(free.withColumn("n", first).where("n = 1").select("kind", "plain", "surrogate"), "surrogates")
        settled = good if settled is None else settled.union(good)
        left = stored(left.join(good, ["kind", "plain"], "left_anti"), "values")
        if left.isEmpty():
            return settled
        used = used.union(good.select("kind", "surrogate"))
    raise ValueError("there are more values of a kind than surrogates for them")


def _written(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate in the spacing and case of the value that it replaces."""
    step = lambda done, c: F.when(
        c.rlike("[0-9A-Za-z]"),
        F.struct(F.concat(done["text"], F.substr(surrogate, done["at"], F.lit(1))).alias("text"), (done["at"] + 1).alias("at")),
    ).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["at"].alias("at")))
    spaced = F.aggregate(
        F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), step,
        lambda done: F.concat(done["text"], F.substr(surrogate, done["at"])),
    )
    named = kind.rlike("^(first|last) ")
    return (
        F.when(kind.isin("phone", "card", "social", "account"), spaced)
        .when((named | (kind == "email")) & (value == F.upper(value)), F.upper(surrogate))
        .when(named, F.initcap(surrogate)).otherwise(surrogate)
    )


def _with_names(text: Column, names: Column) -> Column:
    """A text with surrogates for the ``names`` that stand in it without a title."""
    plain = F.transform(names, lambda n: n["plain"])
    pattern = F.concat(
        F.lit(rf"(?<!{_LETTER})(?=\p{{Lu}})(?iu:"), F.array_join(plain, "|"), F.lit(rf")(?!{_LETTER})")
    )

    def replaced(name: Column) -> Column:
        surrogate = F.get(names, F.array_position(plain, F.lower(name)).cast("int") - 1)["surrogate"]
        return F.when(name == F.upper(name), F.upper(surrogate)).otherwise(F.initcap(surrogate))

    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda before, name: F.concat(before, F.coalesce(replaced(name), name, F.lit(""))),
    )
    return F.when(F.size(names) == 0, text).otherwise(F.array_join(pieces, ""))


def replace_personal_data(docs: DataFrame, key: str | None = None, text: str = "text") -> DataFrame:
    """Replace personal data in every whole text; all columns and rows stay.

    ``key`` is secret and fixes the surrogates: the same key gives the same ones
    wherever they don't collide.  Without one, each call draws its own.  Null and empty texts and texts without personal
    data stay as they are.
    """
    key = key or token_hex(32)
    names = docs.columns
    held = F.coalesce(F.col(f"`{text}`").rlike(PATTERN), F.lit(False))
    columns = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)]
    own = f"c{[c.lower() for c in names].index(text.lower())}"
    private = stored(docs.where(held).select(*columns).withColumn("row", F.monotonically_increasing_id()), "private")
    entities = private.select("row", F.posexplode(F.regexp_extract_all(own, F.lit(PATTERN), F.lit(0))).alias("at", "entity"))
    parts = entities.select("row", "at", F.posexplode(_parts(F.col("entity"))).alias("part", "piece")).select(
        "row", "at", "part", "piece.kind", "piece.value", _plain(F.col("piece.kind"), F.col("piece.value")).alias("plain")
    )
    parts = stored(parts, "parts")
    known = surrogates(parts.where("kind != 'keep'").select("kind", "plain"), key)
    joined = parts.join(known, ["kind", "plain"], "left").withColumn(
        "new", F.when(F.col("kind") == "keep", F.col("value")).otherwise(_written(F.col("kind"), F.col("value"), F.col("surrogate")))
    )
    ordered = lambda *by: F.transform(F.sort_array(F.collect_list(F.struct(*by, "new"))), lambda x: x["new"])
    # Longer names come first, so that none is taken for a shorter one within it.
    name = F.struct((-F.char_length("plain")).alias("order"), "plain", "kind", "surrogate")
    titled = F.collect_list(F.when(F.col("kind").rlike("^(first|last) "), name))
    whole = joined.groupBy("row", "at").agg(F.array_join(ordered("part"), "").alias("new"), titled.alias("names"))
    new = whole.groupBy("row").agg(
        ordered("at").alias("new"), F.sort_array(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names")
    )
    between = F.split(own, PATTERN, -1)
    joined_text = F.array_join(
        F.zip_with(between, F.col("new"), lambda a, b: F.concat(_with_names(a, F.col("names")), F.coalesce(b, F.lit("")))), ""
    )
    changed = private.join(new, "row").withColumn(own, joined_text)
    changed = changed.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)])
    return docs.where(~held).union(changed)


def private_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return replace_personal_data(docs, key).select("doc_id", "text")

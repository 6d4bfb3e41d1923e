"""Finding benchmark items in a corpus, also with other numbers, names or units, in DataFrame operations only.

Texts are reduced to tokens in two forms. The **literal** form is lower-cased. In the **template** form, numbers, the
units after them and names are replaced by typed placeholders, which are the **slots**. Windows of both forms are
hash-joined to those of the benchmark. The windows that meet an item at the same offset make an **alignment**.

An alignment is a re-parameterised copy if its slots are consistent: wherever the item repeats a value the document
repeats one, and the other way round. "Ann gives Bob 3 pens, and Bob gives Ann 5" is thus found in "Eve gives Tom 4
pens, and Tom gives Eve 9", but not in a text about four different people.

Slots alone fit any table of figures or list of names. So a copy must also share **words**, the tokens that are not
slots, with its item. They are counted over the whole alignment, however few of them a single window has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.llm.corpus import document_key
from raincheck.primitives.rows import union_all
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import keeps_only_result, stage_as_parquet

# Units of length, mass, volume, time, money and proportion, as they follow a number. A plural s is allowed.
UNITS = (
    "mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre "
    "inch inches ft foot feet yard mile mph "
    "mg g kg gram kilogram ton tonne oz ounce lb pound "
    "ml l liter litre cup pint quart gallon "
    "sec second min minute h hr hour day week month year "
    "cent dollar euro yen rupee percent degree"
).split()

# Words that are capitalised because they open a sentence. Any other capitalised word is taken for a name.
SENTENCE_OPENERS = (
    "A An The This That These Those There Each Every All Some "
    "I You He She It We They His Her Its Their "
    "What Which Who When Where Why How If Then And But Or So As "
    "In On At By For From To Of With After Before "
    "Is Are Was Were Do Does Did Can Let Find Given Calculate Compute Solve Suppose"
).split()

_UNIT_SYMBOL_PATTERN = r"[%°\p{Sc}]"
_TOKEN_PATTERN = (
    rf"[\p{{L}}\p{{M}}]++|\p{{N}}++(?:[.,]\p{{N}}++)*+|{_UNIT_SYMBOL_PATTERN}"
)
# In the order of their use, on tokens that each have a space on either side.
_PLACEHOLDER_RULES = (
    (r" \p{N}\S*+", " <number>"),
    (
        rf" (?:{_UNIT_SYMBOL_PATTERN}|(?<=<number> )(?i:{'|'.join(UNITS)})s?(?= ))",
        " <unit>",
    ),
    (rf" (?=\p{{Lu}})(?!(?:{'|'.join(SENTENCE_OPENERS)}) )\S++", " <name>"),
)
_ALIGNMENT_KEYS = ["key", "item", "item_length", "offset"]
# One word among slots is no more than the label of a list.
_MIN_FULL_MATCH_WORDS = 2


def tokenize_with_spaces(text: Column) -> Column:
    """The words, numbers and unit signs of a text, each between single spaces."""
    return F.concat_ws(
        " ", F.lit(""), F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), F.lit("")
    )


def substitute_placeholders(spaced: Column) -> Column:
    """Replace each number, unit and name of ``spaced_tokens`` by the placeholder of its type."""
    for pattern, placeholder in _PLACEHOLDER_RULES:
        spaced = F.regexp_replace(spaced, pattern, placeholder)
    return spaced


@keeps_only_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    max_broadcast_windows: int = 4_000_000,
) -> DataFrame:
    """The places where documents hold a benchmark item (``item_id``, ``text``) or a re-parameterised copy of one.

    A leak covers at least ``min_tokens`` of an item, or all of a shorter item. Case, punctuation and spacing do not
    matter. An item of fewer than ``window`` tokens cannot be told from ordinary prose and matches nothing, as does a
    null text on either side. A re-parameterised copy of a whole item needs two words, and one of a part half a window.

    Returns a row per leak, however often its rows are repeated: the document's ``key`` and ``doc_id``, the
    ``item_id``, the ``start`` among the document's tokens, the ``n_tokens`` covered, and ``n_changed``, the slots
    that have another value. Ids may be null. An empty table on either side gives no rows.

    :param max_broadcast_windows: the most hashes broadcast at once. A benchmark with more takes several scans.
    """
    item = F.struct(
        benchmark["item_id"], F.xxhash64(benchmark["text"]).alias("text_hash")
    ).alias("item")
    known = stage_as_parquet(
        _explode_windows(benchmark, item, window)
        .selectExpr(
            "hash",
            "item",
            "size(literal) AS item_length",
            "position AS item_position",
            f"slice(literal, position + 1, {window}) AS expected",
            f"transform(slice(tokens, position + 1, {window}), token -> startswith(token, '<')) AS is_slot",
        )
        .distinct()
    )
    hashes = known.select("hash").distinct()
    n_scans = hashes.count() // max_broadcast_windows + 1
    windows = _explode_windows(docs, document_key(docs), window)
    hits = union_all(
        windows.join(
            F.broadcast(hashes.filter(f"pmod(hash, {n_scans}) = {scan}")),
            "hash",
            "left_semi",
        ).selectExpr(
            "hash",
            "key",
            "position",
            f"slice(literal, position + 1, {window}) AS found",
        )
        for scan in range(n_scans)
    )
    return _filter_leaked_alignments(
        _match_windows(stage_as_parquet(hits), known), window, min_tokens
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """A row per input row with what ``find_leaks`` says of it.

    The columns are ``doc_id``, ``contaminated``, ``n_items``, the ``n_tokens`` of its longest leak, and whether any
    leak is ``reparameterised``.
    """
    leaks = (
        find_leaks(docs, benchmark, **settings)
        .groupBy("key")
        .agg(
            F.expr("count(DISTINCT struct(item_id)) AS n_items"),
            F.expr("max(n_tokens) AS n_tokens"),
            F.expr("max(n_changed) > 0 AS reparameterised"),
        )
    )
    return (
        docs.select(document_key(docs))
        .join(leaks, "key", "left")
        .fillna({"n_items": 0, "n_tokens": 0, "reparameterised": False})
        .selectExpr(
            "key.doc_id",
            "n_items > 0 AS contaminated",
            "n_items",
            "n_tokens",
            "reparameterised",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows, with all their columns, in which ``find_leaks`` finds nothing."""
    leaks = find_leaks(docs, benchmark, **settings).select("key")
    return docs.join(leaks, document_key(docs) == leaks["key"], "left_anti")


def _explode_windows(texts: DataFrame, key: Column, window: int) -> DataFrame:
    """A row with a ``position`` and a ``hash`` for each window of either form of each text.

    The rows also refer to the text's ``literal`` tokens and to the ``tokens`` of their form. That costs nothing as
    long as those are dropped before the next shuffle, because generated code does not copy them.
    """

    def tokens(spaced: Column) -> Column:
        return F.split(F.lower(F.trim(spaced)), " ")

    spaced = F.col("spaced")
    position = F.col("position")
    forms = F.posexplode(
        F.array("literal", tokens(substitute_placeholders(spaced)))
    ).alias("form", "tokens")
    last = F.size("tokens") - window
    return (
        texts.select(key, tokenize_with_spaces(texts["text"]).alias("spaced"))
        .withColumn("literal", tokens(spaced))
        .select("*", forms)
        .withColumn(
            "position", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
        )
        .withColumn(
            "hash",
            F.xxhash64("form", *(F.col("tokens")[position + i] for i in range(window))),
        )
    )


def _match_windows(hits: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs of equal windows of a document and an item, with their ``offset``.

    Joined by hash, windows of nothing but slots would pair every run of figures with every other. They make no leak
    on their own, so they are compared only at the offsets where a window with a word meets their item.
    """
    has_word = F.array_contains("is_slot", False)
    seeds = salted_join(
        hits, known.filter(has_word), ["hash"], spread_by=["key", "position"]
    )
    seeds = seeds.withColumn("offset", F.expr("position - item_position"))
    wordless = known.filter(~has_word)
    if wordless.isEmpty():
        return seeds
    offsets = seeds.select("key", "item", "offset").distinct()
    wanted = salted_join(
        offsets, wordless, ["item"], spread_by=["key", "offset"], costly=True
    )
    placed = wanted.withColumn("position", F.expr("item_position + offset"))
    return seeds.unionByName(placed.join(hits, ["hash", "key", "position"]))


def _filter_leaked_alignments(
    matches: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """The alignments that are long enough, and either verbatim or consistent in their slots with enough words."""
    tokens = (
        matches.selectExpr(
            "*", "posexplode(arrays_zip(found, expected, is_slot)) AS (i, token)"
        )
        .filter("token.is_slot OR token.found = token.expected")
        .selectExpr(
            *_ALIGNMENT_KEYS,
            "position + i AS position",
            "token.*",
            "found = expected AS verbatim",
        )
        .groupBy(*_ALIGNMENT_KEYS, "position", "found", "expected")
        .agg(F.max("is_slot").alias("is_slot"), F.max("verbatim").alias("verbatim"))
    )

    def n_values(*sides: str) -> Column:
        return F.size(F.collect_set(F.when(F.col("is_slot"), F.struct(*sides))))

    n_pairs = n_values("found", "expected")
    alignments = tokens.groupBy(*_ALIGNMENT_KEYS).agg(
        F.expr("min(position) AS start"),
        F.expr("count(*) AS n_tokens"),
        F.expr("count_if(NOT is_slot) AS n_words"),
        F.expr("count_if(verbatim) AS n_verbatim"),
        F.expr("count_if(found != expected) AS n_changed"),
        ((n_pairs == n_values("found")) & (n_pairs == n_values("expected"))).alias(
            "consistent"
        ),
    )
    worded = f"2 * n_words >= {window} OR (n_tokens = item_length AND n_words >= {_MIN_FULL_MATCH_WORDS})"
    leaks = alignments.filter(
        f"if(consistent AND ({worded}), n_tokens, n_verbatim) >= least({min_tokens}, item_length)"
    )
    return leaks.select(
        "key", "key.doc_id", "item.item_id", "start", "n_tokens", "n_changed"
    )

"""Process paginated downloads. Each page of a request may be ingested several times, either intact or corrupt."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.documents import parse_strict_json
from raincheck.primitives.rows import first_per_group, with_computed
from raincheck.sources.scratch import checkpoint

_PAGES_PER_CHUNK = 65_536


def decode_pages(pages: DataFrame, result_schema: str | None = None) -> DataFrame:
    """Parse each response into a ``readable`` flag and pagination fields ``total``, ``page_size`` and ``first_record``.

    If ``result_schema`` is given, also parse the page's ``results``. The raw body is kept only if parsing fails.
    """
    fields = f"metadata: {schemas.PAGE_METADATA}" + (
        f", results: array<{result_schema}>" if result_schema else ""
    )
    parsed = with_computed(
        pages, "page", parse_strict_json("body", f"struct<{fields}>")
    )
    return parsed.selectExpr(
        *(column for column in pages.columns if column != "body"),
        "if(page IS NULL, body, NULL) AS body",
        "page IS NOT NULL AS readable",
        "if(page IS NULL, NULL, coalesce(page.metadata.resultset.count, 0)) AS total",
        "if(page IS NULL, NULL, coalesce(page.metadata.resultset.limit, 0)) AS page_size",
        "if(page IS NULL, NULL, coalesce(page.metadata.resultset.offset, 1)) AS first_record",
        *(["page.results"] if result_schema else []),
    )


def deduplicate_pages(
    decoded_pages: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Keep the earliest readable response for each request and page offset."""
    return first_per_group(
        decoded_pages.filter("readable").drop("body"),
        [*request_keys, "page_offset"],
        ["seq"],
    )


def find_unreadable_pages(decoded_pages: DataFrame) -> DataFrame:
    """Return the responses that failed to parse as reject records."""
    return (
        decoded_pages.filter("NOT readable")
        .selectExpr("seq", "'unreadable' AS reason", "body AS detail")
        .distinct()
    )


def find_missing_pages(
    decoded_pages: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return the missing pages of each request, or just its first page if it has no readable pages."""
    pagination_aggs = [
        F.max("total").alias("total"),
        F.max("page_size").alias("page_size"),
    ]
    pages = checkpoint(
        decoded_pages.groupBy(
            F.struct(*request_keys).alias("request"), "page_offset"
        ).agg(*pagination_aggs)
    )
    n_pages_expr = """CASE WHEN total IS NULL THEN 1 WHEN least(total, page_size) < 1 THEN 0
                      ELSE (total - 1) div page_size + 1 END"""
    requests = (
        pages.groupBy("request")
        .agg(*pagination_aggs)
        .withColumn("n_pages", F.expr(n_pages_expr))
        .filter("n_pages > 0")
    )

    # Generate page numbers in chunks so that a large download does not end up in one huge array or a single task.
    chunks = requests.selectExpr(
        "*", f"explode(sequence(0, n_pages - 1, {_PAGES_PER_CHUNK})) AS start"
    )
    page_numbers = chunks.repartition("request", "start").selectExpr(
        "*",
        f"explode(sequence(start, least(start + {_PAGES_PER_CHUNK}, n_pages) - 1)) AS number",
    )
    expected_pages = page_numbers.withColumn(
        "page_offset", F.expr("int(1 + number * coalesce(page_size, 0))")
    )
    missing_pages = expected_pages.join(
        pages.filter("total IS NOT NULL"), ["request", "page_offset"], "left_anti"
    )
    return missing_pages.select("request.*", "page_offset", "total", "page_size")


def download_status(decoded_pages: DataFrame, request_keys: Sequence[str]) -> DataFrame:
    """Count the expected and received pages per request. ``decoded_pages`` must not contain duplicate rows.

    Offsets are collected per request chunk, which bounds the size of both the sets and the window partitions.
    """
    request_window = Window.partitionBy(*request_keys)
    chunks = (
        decoded_pages.groupBy(
            *request_keys, F.expr(f"page_offset div {_PAGES_PER_CHUNK}")
        )
        .agg(
            F.count("*").alias("n_landings"),
            F.expr("count_if(NOT readable)").alias("n_unreadable"),
            F.expr("collect_set(page_offset) FILTER (WHERE readable)").alias("offsets"),
            F.max("total").alias("total"),
            F.max("page_size").alias("page_size"),
        )
        .withColumns(
            {
                "total": F.max("total").over(request_window),
                "page_size": F.max("page_size").over(request_window),
            }
        )
        .selectExpr(
            "*",
            "if(total >= 1 AND page_size >= 1, total, 1) AS last",
            "greatest(page_size, 1) AS step",
        )
    )
    n_received_expr = (
        "size(filter(offsets, o -> o BETWEEN 1 AND last AND (o - 1) % step = 0))"
    )
    return (
        chunks.groupBy(*request_keys)
        .agg(
            F.sum("n_landings").alias("n_landings"),
            F.sum("n_unreadable").alias("n_unreadable"),
            F.expr("int(max((last - 1) div step + 1))").alias("pages_needed"),
            F.expr(f"int(sum({n_received_expr}))").alias("pages_landed"),
        )
        .selectExpr("*", "pages_needed = pages_landed AS complete")
    )

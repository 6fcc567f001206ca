"""Extract article text from web pages by inferring each site's template.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003). A token's occurrence vector holds
its count on each page of a host. Tokens emitted by the same part of a template have the same vector and form an
equivalence class. Frequent classes that are consistently ordered and properly nested make up the template, and the text
between their tokens fills its slots.

Each vector is represented by a hash that can be accumulated page by page, so the classes are computed with ordinary
aggregations. No task has to hold all pages of a host in memory.
"""

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.html_blocks import parse_page
from rosterflow.llm.html_templates import (
    Template,
    Token,
    extract_article_text,
    tokenize_page,
)
from rosterflow.llm.texts import iter_text_slices
from rosterflow.operators.partitioning import repartition_small_input
from rosterflow.operators.skew import lookup_join
from rosterflow.scratch import materialize, workspace

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
_TOKEN_TYPE = pa.struct(
    [(name, pa.bool_() if name == "is_text" else pa.int64()) for name in Token._fields]
)
_TOKENS_DDL = (
    "array<struct<position: bigint, identity: bigint, parent: bigint, is_text: boolean, occurrences: bigint, "
    "prose_chars: bigint>>"
)
_TEMPLATE_CACHE_SIZE = 256


def infer_templates(
    pages: DataFrame, min_pages: int = 5, min_share: float = 0.1
) -> DataFrame:
    """Infer ``(host, template)`` rows from ``pages`` (``url``, ``html``). Templates are JSON and can be persisted.

    An equivalence class must occur on at least ``min_pages`` pages and ``min_share`` of its host's pages. This bounds
    a template to 1 / ``min_share`` times the token count of an average page, regardless of host size. Pages are
    deduplicated by content, and those whose URL is null or has no host are ignored.
    """
    valid_pages_df = repartition_small_input(
        pages.select(_extract_host().alias("host"), "html").where("host != ''")
    )
    parsed_df = valid_pages_df.select(
        "host", F.arrow_udf(_tokenize, _TOKENS_DDL)("html").alias("tokens")
    )
    deduplicated_df = parsed_df.withColumn("page", F.xxhash64("tokens")).dropDuplicates(
        ["host", "page"]
    )
    grouped_tokens = deduplicated_df.select("host", "page", F.inline("tokens")).groupBy(
        "host", "identity", "parent", "is_text"
    )
    token_stats_df = grouped_tokens.agg(
        F.count("*").alias("pages"),
        F.bit_xor(F.xxhash64("page", "occurrences")).alias("vector"),
        *(
            F.avg(name).alias(name)
            for name in ("position", "occurrences", "prose_chars")
        ),
    )
    with workspace(pages.sparkSession) as save:
        recurring_df = save(token_stats_df.where(F.col("pages") >= min_pages))
        page_counts_df = recurring_df.where("parent = -1").select(
            "host", F.col("pages").alias("host_pages")
        )
        frequent_df = lookup_join(recurring_df, page_counts_df, ["host"]).where(
            F.col("pages") >= min_share * F.col("host_pages")
        )
        class_tokens = F.collect_list(F.struct(*Token._fields))
        classes_df = frequent_df.groupBy("host", "vector", "pages").agg(
            class_tokens.alias("tokens")
        )
        template_json = F.to_json(F.collect_list(F.struct("pages", "tokens")))
        return materialize(
            classes_df.groupBy("host").agg(template_json.alias("template"))
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add ``text``: each page's article, stripped of menus, notices, ads, forms, scripts, comments and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by blank lines in
    document order. If ``templates`` is not provided, it is inferred from ``pages``. A page with no template for its
    host (e.g. a null ``url``) is processed using only its own markup and text.

    An existing ``text`` column is replaced, and all other columns pass through. Null or empty ``html`` yields empty
    text; long pages are never truncated. Duplicate rows get the same text, and ids have no effect. Empty input yields
    no rows.
    """
    templates = infer_templates(pages) if templates is None else templates
    keyed_df = repartition_small_input(pages.drop("text")).select(
        _extract_host().alias("host"), F.struct("*").alias("page")
    )
    joined_df = lookup_join(
        keyed_df,
        templates,
        ["host"],
        "left",
        probe=pages.select(_extract_host().alias("host")),
    )
    return joined_df.select(
        "page.*",
        F.arrow_udf(_extract_text_batch, "string")("page.html", "template").alias(
            "text"
        ),
    )


def _extract_host() -> Column:
    return F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)


def _tokenize(markup: pa.Array) -> pa.Array:
    batches = (
        [tokenize_page(parse_page(page)) for page in markup[batch_slice].to_pylist()]
        for batch_slice in iter_text_slices(markup)
    )
    return pa.concat_arrays(
        [pa.array(tokens, pa.list_(_TOKEN_TYPE)) for tokens in batches]
    )


def _extract_text_batch(markup: pa.Array, templates: pa.Array) -> pa.Array:
    @lru_cache(_TEMPLATE_CACHE_SIZE)
    def parse_template(template_json: str | None) -> Template:
        classes = json.loads(template_json or "[]")
        return Template(
            (token_class["pages"], [Token(**token) for token in token_class["tokens"]])
            for token_class in classes
        )

    texts = (
        extract_article_text(parse_page(page.as_py()), parse_template(template.as_py()))
        for page, template in zip(markup, templates)
    )
    return pa.array(texts, pa.string())

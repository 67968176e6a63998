"""Main text extraction and boilerplate removal for web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rainledger.llm.columns import text_or_empty
from rainledger.llm.kernels.density import extract_texts
from rainledger.llm.tasks import run_kernel


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the ``page_id``, ``url`` and main ``text`` of each page.

    Each element is scored by composite text density: characters per tag, discounted for links. The
    container with the highest sum of child densities is selected as the article. Explicitly marked menus,
    headers, footers, sidebars, notices, adverts and forms count as link text and are never output. The
    same applies to comment sections, which are detected by structure or heading. A name that only hints
    at boilerplate, such as "related-work", lowers a block's density, and names of inline elements are
    ignored. Only the headings and the lead are kept from the article's own header. Character references
    are decoded, whitespace within a block is collapsed to one space, and blocks are joined with newlines
    in document order. No shuffle is required.

    Null, empty or textless HTML returns an empty string. Malformed markup is parsed on a best-effort
    basis, and pages of any length or depth are parsed in full, in linear time. Ties go to the first
    container. Each input row produces one output row, regardless of its id and URL. Other columns are
    ignored, and empty input returns no rows.
    """
    input_df = pages.select(
        col(id_col).cast("bigint").alias("page_id"),
        col(url_col).cast("string").alias("url"),
        text_or_empty(html_col).cast("binary").alias("html"),
    )
    return run_kernel(
        input_df, extract_texts, "page_id bigint, url string, text string"
    )

"""Paging decisions over landed pages: the sequential scan, the per-run page
budget and the progress checkpoints the scan implies.

A date is read from offset 0, page after page; the next offset is the
page's start plus the rows it returned, and the read stops after a short or
empty page or when the expected page is missing (an unparsable body counts
as missing).  Only page metadata (keys, size, validity) takes part; bodies
never enter these shuffles.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.sources.landed import latest_landed_pages, page_sizes, reported_count, rows_of
from searchlake.sources.workspace import stored

DATE_KEYS = ["site_id", "data_date"]


# Offsets are cut into blocks of this many rows.  Every window runs within one
# block, or over the blocks of one date, so no task ever holds a whole date.
BLOCK_ROWS = 1 << 22


def page_metadata(landed: DataFrame, requested: DataFrame | None = None,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Latest landing of each page of the requested dates, with its size
    and its offset block. It is written to the shared folder at once: the scan
    uses it several times, and bodies should be parsed once."""
    if requested is not None:
        landed = landed.join(requested.select(*DATE_KEYS).distinct(), DATE_KEYS, "left_semi")
    # Sized where they are read: bodies stay out of the choice of the latest landing.
    sizes = latest_landed_pages(page_sizes(landed, ("fetched_at",)), ("row_limit", "valid", "n"), False)
    sizes = sizes.withColumn("_block", F.floor(F.col("start_row") / F.lit(block_rows)))
    return stored(sizes, "page-metadata")


def landed_page_scan(landed: DataFrame, requested: DataFrame | None = None,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pages a sequential read of each requested date consumes.

    One row per read page: fetch_id, keys, row_limit, ``row_count`` (n),
    ``chain_index`` (pages read before it), ``nonempty_before`` (non-empty
    pages read before it) and ``complete`` (the read ended on a short or
    empty page).
    """
    return scan_pages(page_metadata(landed, requested, block_rows), block_rows)


def scan_pages(meta: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``landed_page_scan`` over page metadata: one row per page with
    fetch_id, site_id, data_date, start_row, row_limit, valid and n.

    Invalid pages count as missing.  When a date's pages do not overlap (the
    normal case), the read is a prefix in start order: a page is read when
    every earlier page was read and full and it starts where the previous
    page ended, page 0 first.  So that no task holds a whole date, offsets
    are cut into blocks of ``block_rows``:

    * one window pass within each block gives each page its index, the
      non-empty pages, greatest end and broken links before it;
    * one row per block (count, first start, last page, flags) and a window
      over a date's blocks give what precedes each block: pages, non-empty
      pages, greatest end, whether the read already broke, and whether the
      block's first page continues the previous block's last page;
    * the block rows are joined back to their pages.

    Dates where a page starts inside an earlier page's rows are read by
    ``follow_pages`` instead; whether there are any is looked up at once.
    """
    block = ["site_id", "data_date", "_block"]
    if "_block" not in meta.columns:
        meta = meta.withColumn("_block", F.floor(F.col("start_row") / F.lit(block_rows)))
    in_block = Window.partitionBy(*block).orderBy("start_row")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = (meta.where("valid").drop("valid")
         .withColumn("_end", F.col("start_row") + F.col("n"))
         .withColumn("_full", F.col("n") >= F.col("row_limit")))
    first_in_block = F.lag("start_row").over(in_block).isNull()
    local_bad = ~first_in_block & ~F.coalesce(
        (F.lag("_end").over(in_block) == F.col("start_row")) & F.lag("_full").over(in_block),
        F.lit(False))
    m = (m.withColumn("_idx_in", F.row_number().over(in_block) - 1)
         .withColumn("_nonempty_in", F.coalesce(F.count_if(F.col("n") > 0).over(before), F.lit(0)))
         .withColumn("_reach_in", F.max("_end").over(before))
         .withColumn("_local_bad", local_bad))
    m = m.withColumn("_bad_upto_in", F.count_if("_local_bad").over(upto))

    blocks = (m.groupBy(*block)
              .agg(F.count(F.lit(1)).alias("_pages"),
                   F.count_if(F.col("n") > 0).alias("_nonempty"),
                   F.min("start_row").alias("_first_start"),
                   F.max("_end").alias("_block_end"),
                   F.max(F.struct("start_row", "_end", "_full")).alias("_last"),
                   F.max("_local_bad").alias("_any_bad"),
                   F.max(F.coalesce(F.col("start_row") < F.col("_reach_in"), F.lit(False)))
                   .alias("_overlap_in"),
                   F.max((F.col("n") < F.col("row_limit")) & (F.col("_bad_upto_in") == 0))
                   .alias("_short_ok")))
    by_block = Window.partitionBy(*DATE_KEYS).orderBy("_block")
    prior = by_block.rowsBetween(Window.unboundedPreceding, -1)
    whole_date = Window.partitionBy(*DATE_KEYS)
    prev_last = F.lag("_last").over(by_block)
    blocks = (blocks
              .withColumn("_first_linked", F.when(prev_last.isNull(), F.col("_first_start") == 0)
                          .otherwise((prev_last["_end"] == F.col("_first_start"))
                                     & prev_last["_full"]))
              .withColumn("_pages_prev", F.coalesce(F.sum("_pages").over(prior), F.lit(0)))
              .withColumn("_nonempty_prev", F.coalesce(F.sum("_nonempty").over(prior), F.lit(0)))
              .withColumn("_reach_prev", F.max("_block_end").over(prior))
              .withColumn("_overlap", F.col("_overlap_in")
                          | F.coalesce(F.col("_first_start") < F.col("_reach_prev"), F.lit(False))))
    blocks = (blocks
              .withColumn("_block_bad", F.col("_any_bad") | ~F.col("_first_linked"))
              .withColumn("_prior_bad", F.coalesce(F.max("_block_bad").over(prior), F.lit(False)))
              .withColumn("_open", ~F.col("_prior_bad") & F.col("_first_linked")))
    blocks = blocks.select(
        *block, "_pages_prev", "_nonempty_prev", "_open",
        F.max("_overlap").over(whole_date).alias("_irregular"),
        F.coalesce(F.max(F.col("_open") & F.col("_short_ok")).over(whole_date), F.lit(False))
        .alias("complete"))
    m = m.join(blocks, block)

    kept = F.col("_open") & (F.col("_bad_upto_in") == 0)
    regular = (m.where(~F.col("_irregular") & kept)
               .select("fetch_id", *DATE_KEYS, "start_row", "row_limit", "n",
                       (F.col("_pages_prev") + F.col("_idx_in")).cast("long").alias("chain_index"),
                       (F.col("_nonempty_prev") + F.col("_nonempty_in")).cast("long")
                       .alias("nonempty_before"),
                       "complete"))
    irregular = blocks.where("_irregular").select(*DATE_KEYS).distinct()
    read = regular
    if not irregular.isEmpty():
        read = read.unionByName(follow_pages(meta.where("valid").join(irregular, DATE_KEYS, "left_semi")))
    return read.select("fetch_id", *DATE_KEYS, "start_row", "row_limit",
                       F.col("n").alias("row_count"), "chain_index", "nonempty_before",
                       "complete")


def follow_pages(pages: DataFrame) -> DataFrame:
    """The pages that a sequential read of each date consumes, whatever pages overlap.

    Every full page points to the page that starts where it ends. In each round the
    pages known to be read pass on their state along the pointers, and the pointers
    are joined with themselves and so leap twice as far: a read of ``n`` pages takes
    about log2(n) rounds, and no task holds a whole date."""
    page = [*DATE_KEYS, "start_row"]
    pages = pages.select("fetch_id", *page, "row_limit", "n")
    leaps = (pages.where("n > 0 AND n >= row_limit").select(*page, (F.col("start_row") + F.col("n")).alias("to"))
             .join(pages.select(*DATE_KEYS, F.col("start_row").alias("to")), [*DATE_KEYS, "to"]))
    read = pages.where("start_row = 0").select(*page, F.lit(0).cast("long").alias("chain_index"))
    reach = 1
    while True:
        reached = stored(read.join(leaps, page).select(*DATE_KEYS, F.col("to").alias("start_row"),
                                                       (F.col("chain_index") + reach).alias("chain_index")), "pages-reached")
        if reached.isEmpty():
            break
        read = read.unionByName(reached)
        onward = leaps.select(*DATE_KEYS, F.col("start_row").alias("to"), F.col("to").alias("onward"))
        leaps = stored(leaps.join(onward, [*DATE_KEYS, "to"]).select(*page, F.col("onward").alias("to")), "page-leaps")
        reach *= 2
    read = pages.join(read, page)
    ended = read.groupBy(*DATE_KEYS).agg(F.max(F.col("n") < F.col("row_limit")).alias("complete"))
    # Only a full page leads on, so every page before another has records.
    return read.withColumn("nonempty_before", F.col("chain_index")).join(ended, DATE_KEYS)


def budgeted_pages(scan: DataFrame, sites: DataFrame) -> DataFrame:
    """Apply each site's per-run page budget to scanned pages.

    Pages are ordered per site by data_date descending, then start_row; a
    page is kept while fewer than ``page_budget`` earlier pages of the site
    are non-empty.  That count is the scan's non-empty pages before the page
    within its date plus the non-empty pages of the site's newer dates,
    a running sum over one row per date; no window spans a date's pages.
    """
    per_date = (scan.groupBy(*DATE_KEYS)
                .agg(F.count_if(F.col("row_count") > 0).alias("_pages")))
    newer = F.sum("_pages").over(Window.partitionBy("site_id").orderBy(F.col("data_date").desc())
                                 .rowsBetween(Window.unboundedPreceding, -1))
    before_dates = per_date.select(*DATE_KEYS, F.coalesce(newer, F.lit(0)).alias("_newer"))
    allowance = (before_dates.join(sites.select("site_id", "page_budget"), "site_id")
                 .select(*DATE_KEYS, (F.col("page_budget") - F.col("_newer")).alias("_left")))
    return (scan.join(allowance, DATE_KEYS)
            .where(F.col("nonempty_before") < F.col("_left"))
            .drop("_left"))


def page_checkpoints(scan: DataFrame) -> DataFrame:
    """One checkpoint per read page: record_position = start_row + n and
    is_date_completed = n < row_limit; an empty page gives (0, true)."""
    n = F.col("row_count")
    return scan.select(*DATE_KEYS, "start_row",
                       F.when(n == 0, F.lit(0).cast("long"))
                       .otherwise(F.col("start_row") + n).alias("record_position"),
                       ((n == 0) | (n < F.col("row_limit"))).alias("is_date_completed"))


def answers_received(landed: DataFrame) -> DataFrame:
    """What each landed answer brought: ``row_count`` records with ``clicks`` in all, and
    whether it ended its date (it has fewer records than asked for)."""
    clicks = F.aggregate("rows", F.lit(0).cast("long"), lambda total, r: total + reported_count(r, "clicks"))
    return (rows_of(landed).select(*DATE_KEYS, "start_row", "row_limit",
                                   F.coalesce(F.size("rows"), F.lit(0)).cast("long").alias("row_count"),
                                   F.coalesce(clicks, F.lit(0)).alias("clicks"))
            .withColumn("is_date_completed", F.col("row_count") < F.col("row_limit")))


def page_gap_report(landed: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Per landed (site_id, data_date) whose sequential read does not
    complete: pages and rows read, the offset the next read must request,
    and why the read stops there ('unparsable page' when a page landed at
    that offset but its body is not a JSON object, else 'missing page').

    This is the refetch list of the landed data: requesting ``next_offset``
    for each row resumes every incomplete date exactly where it broke.
    """
    meta = page_metadata(landed, requested)
    scan = scan_pages(meta)
    dates = landed.select(*DATE_KEYS).distinct()
    if requested is not None:
        dates = dates.join(requested.select(*DATE_KEYS).distinct(), DATE_KEYS, "left_semi")
    read = scan.groupBy(*DATE_KEYS).agg(
        F.count(F.lit(1)).alias("read_pages"),
        F.sum("row_count").alias("read_rows"),
        F.max("complete").alias("_complete"),
        F.max(F.col("start_row") + F.col("row_count")).alias("_end"))
    landed_at = meta.select(*DATE_KEYS, F.col("start_row").alias("next_offset"),
                            F.lit(True).alias("_landed"))
    gaps = (dates.join(read, DATE_KEYS, "left")
            .where(~F.coalesce("_complete", F.lit(False)))
            .select(*DATE_KEYS,
                    F.coalesce("read_pages", F.lit(0)).cast("long").alias("read_pages"),
                    F.coalesce("read_rows", F.lit(0)).cast("long").alias("read_rows"),
                    F.coalesce("_end", F.lit(0)).cast("long").alias("next_offset")))
    return (gaps.join(landed_at, [*DATE_KEYS, "next_offset"], "left")
            .select(*DATE_KEYS, "read_pages", "read_rows", "next_offset",
                    F.when(F.col("_landed"), "unparsable page").otherwise("missing page")
                    .alias("reason")))

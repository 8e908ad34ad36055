"""Daily feed jobs: normalise each board's jobs into postings, cut paged feeds
at their first failed page, attach Greenhouse details, drop repeated URLs and
concatenate the feeds in their fixed order.

"a or b" in the feed rules falls back when a is null or ''. Every selection of
"the first" or "the latest" row is an aggregate (`min`/`max` of a struct), not
a window, so a hot key is reduced map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.config import DEFAULT, Settings
from jobsift.functions import rules
from jobsift.functions.html import html_text, html_text_joined
from jobsift.functions.text import first_present, is_blank, iso_timestamp, epoch_seconds, strip, title_case_runs
from jobsift.sources import feeds as src

POSTING_COLUMNS = [
    "response_id", "pos", "source", "title", "company", "url", "location", "salary_raw", "skills_raw",
    "description", "posted_at", "employment_type", "is_remote",
]
CARRIED = ["run_id", "board", "page"]

GREENHOUSE_JOB = (
    "struct<id: string, title: string, company_name: string, absolute_url: string, "
    "location: string, updated_at: string>"
)
HIMALAYAS_JOB = (
    "struct<title: string, companyName: string, applicationLink: string, guid: string, pubDate: string, "
    "minSalary: string, maxSalary: string, currency: string, locationRestrictions: string, "
    "categories: string, description: string, employmentType: string>"
)
WFHNG_JOB = (
    "struct<title: struct<rendered: string>, content: struct<rendered: string>, link: string, "
    "date_gmt: string, metas: struct<_job_apply_url: string, _job_salary: string, _job_category: string>>"
)
REMOTIVE_JOB = (
    "struct<title: string, company_name: string, url: string, publication_date: string, "
    "candidate_required_location: string, salary: string, tags: string, description: string>"
)


def _joined_list(json_text: Column) -> Column:
    """A JSON array of strings joined by ', '; null when absent or not an array."""
    return F.array_join(F.from_json(json_text, "array<string>"), ", ")


def _nonzero(text: Column) -> Column:
    return ~is_blank(text) & F.coalesce(text.try_cast("double") != F.lit(0.0), F.lit(True))


def _drop_incomplete(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        t = ~is_blank(F.col(c))
        cond = t if cond is None else cond & t
    return df.filter(cond)


def normalize_greenhouse(elements: DataFrame) -> DataFrame:
    """Greenhouse job -> posting. Company falls back to the title-cased board slug."""
    j = elements.withColumn("j", F.from_json("job_json", GREENHOUSE_JOB))
    loc_name = F.get_json_object(F.col("j.location"), "$.name")
    location = F.coalesce(loc_name, F.lit(""))
    out = j.select(
        "response_id", "pos", *CARRIED,
        F.col("j.id").try_cast("bigint").alias("job_id"),
        F.lit("greenhouse").alias("source"),
        strip(F.coalesce(F.col("j.title"), F.lit(""))).alias("title"),
        first_present(strip(F.col("j.company_name")), title_case_runs(F.col("board"))).alias("company"),
        strip(F.coalesce(F.col("j.absolute_url"), F.lit(""))).alias("url"),
        location.alias("location"),
        F.lit(None).cast("string").alias("salary_raw"),
        F.lit(None).cast("string").alias("skills_raw"),
        F.lit(None).cast("string").alias("description"),
        iso_timestamp(F.col("j.updated_at")).alias("posted_at"),
        F.lit(None).cast("string").alias("employment_type"),
        F.lower(location).contains("remote").alias("is_remote"),
    )
    return _drop_incomplete(out, "title", "company", "url")


def normalize_himalayas(elements: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    f = settings.feeds
    j = elements.withColumn("j", F.from_json("job_json", HIMALAYAS_JOB))
    restrictions = _joined_list(F.col("j.locationRestrictions"))
    salary = F.when(
        _nonzero(F.col("j.minSalary")) & _nonzero(F.col("j.maxSalary")),
        F.concat(F.col("j.minSalary"), F.lit("-"), F.col("j.maxSalary"), F.lit(" "),
                 F.coalesce(F.col("j.currency"), F.lit(f.himalayas_default_currency))),
    ).otherwise(F.lit(""))
    out = j.select(
        "response_id", "pos", *CARRIED,
        F.lit("himalayas").alias("source"),
        strip(F.coalesce(F.col("j.title"), F.lit(""))).alias("title"),
        strip(F.coalesce(F.col("j.companyName"), F.lit(""))).alias("company"),
        strip(F.coalesce(first_present(F.col("j.applicationLink"), F.col("j.guid")), F.lit(""))).alias("url"),
        F.coalesce(blank_if_empty(restrictions), F.lit(f.himalayas_default_location)).alias("location"),
        salary.alias("salary_raw"),
        F.coalesce(_joined_list(F.col("j.categories")), F.lit("")).alias("skills_raw"),
        F.coalesce(F.col("j.description"), F.lit("")).alias("description"),
        epoch_seconds(F.col("j.pubDate")).alias("posted_at"),
        F.coalesce(F.col("j.employmentType"), F.lit("")).alias("employment_type"),
        F.lit(True).alias("is_remote"),
    )
    return _drop_incomplete(out, "title", "company", "url")


def blank_if_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def normalize_wfhng(elements: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """WorkFromHome.ng listing -> posting: title and description come from rendered HTML."""
    f = settings.feeds
    j = elements.withColumn("j", F.from_json("job_json", WFHNG_JOB))
    categories = F.from_json(F.col("j.metas._job_category"), "map<string, string>")
    out = j.select(
        "response_id", "pos", *CARRIED,
        F.lit("wfhng").alias("source"),
        html_text_joined(strip(F.coalesce(F.col("j.title.rendered"), F.lit("")))).alias("title"),
        F.lit(f.wfhng_company).alias("company"),
        F.coalesce(first_present(F.col("j.metas._job_apply_url"), F.col("j.link")), F.lit("")).alias("url"),
        F.lit(f.wfhng_location).alias("location"),
        F.coalesce(F.col("j.metas._job_salary"), F.lit("")).alias("salary_raw"),
        F.coalesce(F.array_join(F.map_values(categories), ", "), F.lit("")).alias("skills_raw"),
        html_text(F.col("j.content.rendered")).alias("description"),
        iso_timestamp(F.col("j.date_gmt")).alias("posted_at"),
        F.lit(None).cast("string").alias("employment_type"),
        F.lit(True).alias("is_remote"),
    )
    return _drop_incomplete(out, "title", "url")


def normalize_remotive(elements: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Remotive job of a chosen category -> posting."""
    j = elements.filter(F.col("board").isin(*settings.feeds.remotive_categories)).withColumn(
        "j", F.from_json("job_json", REMOTIVE_JOB)
    )
    out = j.select(
        "response_id", "pos", *CARRIED,
        F.lit("remotive").alias("source"),
        strip(F.coalesce(F.col("j.title"), F.lit(""))).alias("title"),
        strip(F.coalesce(F.col("j.company_name"), F.lit(""))).alias("company"),
        strip(F.coalesce(F.col("j.url"), F.lit(""))).alias("url"),
        F.coalesce(F.col("j.candidate_required_location"), F.lit("")).alias("location"),
        F.coalesce(F.col("j.salary"), F.lit("")).alias("salary_raw"),
        F.coalesce(_joined_list(F.col("j.tags")), F.lit("")).alias("skills_raw"),
        F.coalesce(F.col("j.description"), F.lit("")).alias("description"),
        iso_timestamp(F.col("j.publication_date")).alias("posted_at"),
        F.lit(None).cast("string").alias("employment_type"),
        F.lit(True).alias("is_remote"),
    )
    return _drop_incomplete(out, "title", "company", "url")


# -- parsed list pages ----------------------------------------------------------

def parse_lists(feed_pages: DataFrame) -> DataFrame:
    """Every daily list response without its body: whether it is good, and its job elements.

    good: status 200 and a job array with at least one element. `jobs` holds
    the elements as their original JSON text (null unless status is 200).
    This is the one parse of the list bodies; the cutoff, the normalisers and
    the URL dedup all read this narrow frame.
    """
    pages = src.daily_lists(feed_pages, ok_only=False)
    jobs = F.when(F.col("status") == 200, src.job_array_text(F.col("body"), F.col("source")))
    return pages.select(
        "response_id", "run_id", "source", "board", "page", "status", jobs.alias("jobs"),
    ).withColumn("good", F.coalesce((F.col("status") == 200) & (F.size("jobs") > 0), F.lit(False)))


def parsed_elements(parsed: DataFrame, source: str) -> DataFrame:
    """Job elements of one feed's successful list pages, from the parsed frame."""
    return parsed.filter((F.col("source") == source) & (F.col("status") == 200)).select(
        "response_id", "run_id", "source", "board", "page",
        F.posexplode("jobs").alias("pos", "job_json"),
    ).withColumn("pos", F.col("pos").cast("int"))


# -- paged feeds --------------------------------------------------------------

def paged_feed_cutoff(feed_pages: DataFrame, settings: Settings = DEFAULT, parsed: DataFrame | None = None) -> DataFrame:
    """Good pages of each paged fetch before its first failed, empty or missing page, up to the cap.

    A fetch is (run_id, source, board). The cutoff is the smallest of: the
    first page that is not good, the first page number with no row, and the
    cap + 1. Each fetch is reduced to that one number by an aggregate.
    """
    caps = dict(settings.feeds.page_caps)
    cap = F.lit(None).cast("int")
    for s, c in caps.items():
        cap = F.when(F.col("source") == s, F.lit(c)).otherwise(cap)
    parsed = parse_lists(feed_pages) if parsed is None else parsed
    pages = parsed.filter(F.col("source").isin(*caps)).select(
        "response_id", "run_id", "source", "board", "page", "good", cap.alias("cap"),
    )
    fetch = ["run_id", "source", "board"]
    # First page number with no row: the smallest p + 1 over present pages p whose
    # successor is absent, or 1 when page 1 itself is absent.
    present = pages.select(*fetch, "page").filter(F.col("page").isNotNull()).distinct()
    succ = present.select(*fetch, (F.col("page") - 1).alias("page"), F.lit(True).alias("has_next"))
    gaps = (
        present.join(succ, fetch + ["page"], "left")
        .groupBy(*fetch)
        .agg(
            F.min(F.when(F.col("has_next").isNull(), F.col("page") + 1)).alias("after_last"),
            F.min("page").alias("first_page"),
        )
        .select(*fetch, F.when(F.col("first_page") > 1, F.lit(1)).otherwise(F.col("after_last")).alias("missing"))
    )
    bad = pages.groupBy(*fetch).agg(
        F.min(F.when(~F.col("good"), F.col("page"))).alias("first_bad"),
        F.max("cap").alias("cap"),
    )
    cut = bad.join(gaps, fetch, "left").select(
        *fetch, F.least(F.coalesce("first_bad", F.lit(1 << 30)), F.coalesce("missing", F.lit(1)), F.col("cap") + 1).alias("cutoff")
    )
    return (
        pages.filter(F.col("good"))
        .join(cut, fetch)
        .filter(F.col("page") < F.col("cutoff"))
        .select("response_id", "run_id", "source", "board", "page")
    )


def dedup_by_url(postings: DataFrame) -> DataFrame:
    """Within one fetch keep the posting with the smallest (page, pos) per exact URL."""
    fetch = ["run_id", "source", "board", "url"]
    first = postings.groupBy(*fetch).agg(F.min(F.struct("page", "pos", "response_id")).alias("m"))
    return first.select(
        F.col("m.response_id").alias("response_id"), F.col("m.pos").alias("pos"),
        "run_id", "source", "board", F.col("m.page").alias("page"), "url",
    )


# -- Greenhouse details ---------------------------------------------------------

def latest_details(feed_pages: DataFrame) -> DataFrame:
    """Per (run, source, board, job id): the latest detail response, by fetched_at, then response_id."""
    latest = feed_pages.filter(F.col("kind") == "detail").groupBy("run_id", "source", "board", "job_id").agg(
        F.max(F.struct("fetched_at", "response_id")).alias("d")
    )
    return latest.select("run_id", "source", "board", "job_id", F.col("d.response_id").alias("detail_id"))


def detail_contents(feed_pages: DataFrame) -> DataFrame:
    """The content of each detail response with status 200 and a non-empty string there in a JSON body."""
    content = F.try_variant_get(src.parsed_body(F.col("body")), "$.content", "string")
    return feed_pages.filter((F.col("kind") == "detail") & (F.col("status") == 200)).select(
        F.col("response_id").alias("detail_id"), content.alias("description")
    ).filter(F.col("description") != F.lit(""))


def attach_job_details(left: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """Left join rows carrying (run_id, board, job_id) to their Greenhouse detail content.

    A missing id, a missing or failed detail, or empty content gives null. The latest
    detail is found on narrow columns, so each body moves once, to its job.
    """
    latest = latest_details(feed_pages.filter(F.col("source") == "greenhouse")).drop("source")
    with_detail = left.drop("description").join(latest, ["run_id", "board", "job_id"], "left")
    return with_detail.join(detail_contents(feed_pages), "detail_id", "left").drop("detail_id")


def relevant_greenhouse_elements(feed_pages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Greenhouse list elements whose title names a target role, with their job id."""
    el = src.job_elements(feed_pages, "greenhouse")
    title = F.get_json_object(F.col("job_json"), "$.title")
    return el.filter(rules.relevant_title(title, settings)).select(
        "response_id", "pos", "run_id", "board",
        F.get_json_object(F.col("job_json"), "$.id").try_cast("bigint").alias("job_id"),
    )


def relevant(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return df.filter(rules.relevant_title(F.col("title"), settings))


def feed_postings(feed_pages: DataFrame, settings: Settings = DEFAULT, greenhouse_pages: DataFrame | None = None,
                  parsed: DataFrame | None = None) -> dict[str, DataFrame]:
    """Relevant postings of each feed, ready for the union.

    `parsed` is `parse_lists(feed_pages)`, ideally written once by the caller.
    `greenhouse_pages`, when given, limits Greenhouse to those list responses
    (the daily run passes the watchlisted boards).
    """
    parsed = parse_lists(feed_pages) if parsed is None else parsed
    gh_el = parsed_elements(parsed, "greenhouse")
    if greenhouse_pages is not None:
        gh_el = gh_el.join(greenhouse_pages.select("response_id"), "response_id", "left_semi")
    gh = attach_job_details(relevant(normalize_greenhouse(gh_el), settings), feed_pages)

    kept = paged_feed_cutoff(feed_pages, settings, parsed).select("response_id")
    paged = {}
    for name, fn in (("himalayas", normalize_himalayas), ("wfhng", normalize_wfhng)):
        p = relevant(fn(parsed_elements(parsed, name), settings), settings).join(kept, "response_id", "left_semi")
        survivors = dedup_by_url(p).select("response_id", "pos")
        paged[name] = p.join(survivors, ["response_id", "pos"], "left_semi")
    rem = relevant(normalize_remotive(parsed_elements(parsed, "remotive"), settings), settings)
    return {"greenhouse": gh, "himalayas": paged["himalayas"], "wfhng": paged["wfhng"], "remotive": rem}


def union_feeds(parts: dict[str, DataFrame], settings: Settings = DEFAULT) -> DataFrame:
    """All feeds' postings, each once, tagged with run and feed rank."""
    cols = POSTING_COLUMNS + ["run_id"]
    ranks = dict(settings.feeds.source_ranks)
    out = None
    for name, df in parts.items():
        part = df.select(*cols, F.lit(ranks[name]).alias("source_rank"), "board", "page")
        out = part if out is None else out.unionByName(part)
    return out


def feed_yield(feed_pages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Jobs found and relevant per (source, board), with source subtotals and a grand total."""
    el = src.scan_board_payloads(feed_pages)
    # Only a title that is a JSON string counts; an object title (wfhng) does not.
    t = F.try_variant_get(F.try_parse_json(F.col("job_json")), "$.title", "variant")
    title = F.when(F.schema_of_variant(t) == F.lit("STRING"), F.try_variant_get(t, "$", "string"))
    return (
        el.select("source", "board", rules.relevant_title(title, settings).alias("rel"))
        .rollup("source", "board")
        .agg(F.count(F.lit(1)).alias("jobs_found"), F.count_if(F.col("rel")).alias("relevant"))
    )


def feed_page_health(feed_pages: DataFrame) -> DataFrame:
    """Per run, source and kind: usable, HTTP-failed, unparsable and empty responses."""
    body, source = F.col("body"), F.col("source")
    ok200 = F.col("status") == 200
    parsed = src.parsed_body(body)
    unparsable = ok200 & parsed.isNull()
    jobs = src.job_count(body, source)
    content = F.try_variant_get(parsed, "$.content", "string")
    empty = ok200 & parsed.isNotNull() & F.when(
        F.col("kind") == "list", F.coalesce(jobs, F.lit(0)) == 0
    ).when(F.col("kind") == "detail", content.isNull() | (content == F.lit(""))).otherwise(F.lit(False))
    agg = feed_pages.groupBy("run_id", "source", "kind").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~ok200 | F.col("status").isNull()).alias("http_failed"),
        F.count_if(unparsable).alias("unparsable"),
        F.count_if(empty).alias("empty"),
    )
    return agg.select(
        "run_id", "source", "kind", "responses",
        (F.col("responses") - F.col("http_failed") - F.col("unparsable") - F.col("empty")).alias("ok"),
        "http_failed", "unparsable", "empty",
    )


def feed_dedup_losses(feed_pages: DataFrame, parsed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per daily run and feed: relevant postings, those on pages past the cutoff, repeated URLs and the rest.

    A repeated URL on a cut page counts as cut. Only the paged feeds have either rule. A
    feed that was fetched without success appears with zeros.
    """
    on_kept_page = paged_feed_cutoff(feed_pages, settings, parsed).select("response_id", F.lit(True).alias("on_kept_page"))
    paged = F.col("source").isin(*dict(settings.feeds.page_caps))
    postings = None
    for source, normalize in (("greenhouse", normalize_greenhouse), ("himalayas", normalize_himalayas),
                              ("wfhng", normalize_wfhng), ("remotive", normalize_remotive)):
        part = relevant(normalize(parsed_elements(parsed, source)), settings).select("run_id", "source", "response_id", "board", "url")
        postings = part if postings is None else postings.unionByName(part)
    counts = postings.join(on_kept_page, "response_id", "left").groupBy("run_id", "source").agg(
        F.count(F.lit(1)).alias("relevant"),
        F.count_if(F.col("on_kept_page") | ~paged).alias("uncut"),
        F.count_distinct(F.when(F.col("on_kept_page") & paged, F.struct("board", "url"))).alias("urls"),
    )
    kept = F.when(paged, F.col("urls")).otherwise(F.col("relevant"))
    losses = counts.select(
        "run_id", "source", "relevant", (F.col("relevant") - F.col("uncut")).alias("cut_by_page"),
        (F.col("uncut") - kept).alias("repeated_url"), kept.alias("kept"),
    )
    return parsed.select("run_id", "source").distinct().join(losses, ["run_id", "source"], "left").na.fill(0)

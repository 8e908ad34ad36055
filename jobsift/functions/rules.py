"""Per-posting rules as Column expressions.

Each function returns a Column built from built-in functions only, so the
rules run inside whole-stage codegen and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.config import DEFAULT, Settings
from jobsift.functions.text import col_of, contains_any, is_blank, lower_or_empty, strip


def relevant_title(title: Column | str, settings: Settings = DEFAULT) -> Column:
    """True if the lower-cased title names a target role; null or '' never matches."""
    return F.coalesce(contains_any(F.lower(col_of(title)), settings.titles.relevant_phrases), F.lit(False))


# -- location ---------------------------------------------------------------

def location_rule(location: Column | str, settings: Settings = DEFAULT) -> Column:
    """Which location rule decides: 'blank', 'onsite', 'remote' or 'other'."""
    loc = col_of(location)
    low = F.lower(loc)
    rules = settings.location
    return (
        F.when(loc.isNull() | (strip(loc) == F.lit("")), F.lit("blank"))
        .when(contains_any(low, rules.onsite_phrases), F.lit("onsite"))
        .when(contains_any(low, rules.remote_phrases), F.lit("remote"))
        .otherwise(F.lit("other"))
    )


def location_eligible(location: Column | str, settings: Settings = DEFAULT) -> Column:
    """Accept blank or remote-reading locations; reject office wording and the rest."""
    return location_rule(location, settings).isin("blank", "remote")


def unrestricted(location: Column | str, settings: Settings = DEFAULT) -> Column:
    """Location reads as open to any country; null or '' is false. Not stripped."""
    low = F.lower(col_of(location))
    rules = settings.location
    test = (low == F.lit(rules.unrestricted_exact)) | contains_any(low, rules.unrestricted_phrases)
    return F.coalesce(test, F.lit(False))


# -- title and description --------------------------------------------------

def seniority(title: Column | str, settings: Settings = DEFAULT) -> Column:
    """First level whose phrase the lower-cased title contains; trailing spaces count."""
    low = lower_or_empty(title)
    out = None
    for level, phrases in settings.seniority.levels:
        test = contains_any(low, phrases)
        out = F.when(test, F.lit(level)) if out is None else out.when(test, F.lit(level))
    return out.otherwise(F.lit(settings.seniority.default_level))


def beginner_friendly(title: Column | str, description_text: Column | str, settings: Settings = DEFAULT) -> Column:
    """Entry-level wording in title + ' ' + cleaned description text."""
    blob = F.concat(lower_or_empty(title), F.lit(" "), lower_or_empty(description_text))
    return contains_any(blob, settings.description.beginner_phrases)


def visa_warning(description: Column | str, settings: Settings = DEFAULT) -> Column:
    """Visa, authorisation or office wording in the raw description; null or '' is false."""
    return contains_any(lower_or_empty(description), settings.description.visa_phrases)


# -- loading ----------------------------------------------------------------

def invalid_reason(title, company, url, salary_raw, settings: Settings = DEFAULT) -> Column:
    """First reason a sighting cannot be loaded, else null. Whitespace alone is not missing."""
    title, company, url, salary_raw = map(col_of, (title, company, url, salary_raw))
    w = settings.load
    too_long = (
        (F.length(title) > w.max_title)
        | (F.length(company) > w.max_company)
        | (F.length(url) > w.max_url)
        | F.coalesce(F.length(salary_raw) > w.max_salary_raw, F.lit(False))
    )
    return (
        F.when(is_blank(title), F.lit("missing_title"))
        .when(is_blank(company), F.lit("missing_company"))
        .when(is_blank(url), F.lit("missing_url"))
        .when(too_long, F.lit("too_long"))
    )


def load_location(location: Column | str, settings: Settings = DEFAULT) -> Column:
    """Null becomes '' and the value is cut to the stored width."""
    return F.substring(F.coalesce(col_of(location), F.lit("")), 1, settings.load.max_location)


def job_hash(title, company, url) -> Column:
    """SHA-256 hex of lower(strip(title)) + lower(strip(company)) + strip(url).

    No separator; the URL keeps its case; null when any part is null.
    """
    title, company, url = map(col_of, (title, company, url))
    key = F.concat(F.lower(strip(title)), F.lower(strip(company)), strip(url))
    return F.sha2(key, 256)


def title_key(title) -> Column:
    return F.lower(strip(col_of(title)))


def company_key(company) -> Column:
    return F.lower(strip(col_of(company)))

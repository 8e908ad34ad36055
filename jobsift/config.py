"""Rule settings for the posting jobs.

Every keyword list and threshold the rules use lives here as a default of a
frozen dataclass, so a team can run the same jobs with other settings without
touching the operators. Keyword matching is always a plain substring test on
lower-cased text, with no word boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TitleRules:
    # Phrases that make a posting title relevant to the service. Substring
    # matching means a longer target phrase that contains one of these (such as
    # "senior data engineer") needs no entry of its own.
    relevant_phrases: tuple[str, ...] = (
        "data engineer",
        "analytics engineer",
        "etl developer",
        "etl engineer",
        "data platform engineer",
        "data warehouse engineer",
        "product manager",
        "product management",
    )


@dataclass(frozen=True)
class LocationRules:
    # Location phrases that mean office attendance: the posting is rejected.
    onsite_phrases: tuple[str, ...] = (
        "onsite", "on-site", "on site", "in office", "in-office", "hybrid", "headquarters", "hq",
    )
    # Location phrases that mean the role is open from anywhere: accepted.
    remote_phrases: tuple[str, ...] = (
        "worldwide", "anywhere", "global", "international", "all countries", "africa friendly", "remote",
    )
    # Dashboard flag: the location reads as open to any country.
    unrestricted_exact: str = "remote"
    unrestricted_phrases: tuple[str, ...] = ("africa friendly", "worldwide", "anywhere", "global")


@dataclass(frozen=True)
class SeniorityRules:
    # Ordered (level, phrases); the first level with a phrase in the title wins.
    levels: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("intern", ("intern",)),
        ("junior", ("junior", "jr.", "jr ", "entry", "associate", "graduate", "new grad")),
        ("senior", ("senior", "sr.", "sr ", "lead", "principal", "staff", "head of")),
        ("manager", ("manager", "director", "vp ", "vice president", "chief")),
    )
    default_level: str = "mid"


@dataclass(frozen=True)
class DescriptionRules:
    # Entry-level wording in title + cleaned description.
    beginner_phrases: tuple[str, ...] = (
        "entry level", "junior", "no experience", "new grad", "recent graduate", "0-1 year",
        "0-2 year", "internship", "associate", "beginner", "early career",
    )
    # Visa, work-authorisation or office wording in the raw description.
    visa_phrases: tuple[str, ...] = (
        "visa sponsorship", "sponsor visa", "no sponsorship", "authorized to work in",
        "work authorization", "must be based in", "must reside in", "on-site", "in-office", "hybrid",
    )


@dataclass(frozen=True)
class SalaryRules:
    # Currency markers, case-sensitive, first match wins; anything else is the default.
    currencies: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("GBP", ("£", "GBP")),
        ("EUR", ("€", "EUR")),
        ("CAD", ("CAD",)),
    )
    default_currency: str = "USD"
    # Suffix passes in this order, each with its multiplier.
    suffixes: tuple[tuple[str, int], ...] = (("k", 1_000), ("K", 1_000), ("m", 1_000_000), ("M", 1_000_000))
    lowest: int = 10_000
    highest: int = 1_000_000


@dataclass(frozen=True)
class ScoreRules:
    # Experience points by lower-cased level; null or '' counts as mid.
    level_points: tuple[tuple[str, int], ...] = (
        ("intern", 20), ("junior", 30), ("mid", 25), ("senior", 10), ("manager", 0),
    )
    blank_level: str = "mid"
    other_level_points: int = 15
    skill_cap: int = 40
    quality_cap: int = 30
    salary_points: int = 10
    url_points: int = 5
    remote_points: int = 5
    source_points: tuple[tuple[str, int], ...] = (("greenhouse", 10), ("himalayas", 8))
    other_source_points: int = 5


@dataclass(frozen=True)
class BrowseRules:
    min_score: float = 45.0
    role: str = "all"
    levels: tuple[str, ...] = ("junior", "mid")
    beginner_only: bool = False
    unrestricted_only: bool = False
    # Role facet: title phrases per role (the product facet is narrower than the rubric).
    role_phrases: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("data engineering", ("data engineer", "analytics engineer", "etl", "data platform")),
        ("product management", ("product manager",)),
    )
    strong_score: float = 60.0
    featured_score: float = 80.0
    top_n: int = 8


@dataclass(frozen=True)
class DigestRules:
    min_score: float = 45.0
    window_hours: int = 24
    # Hour of the day (UTC) at which digests are sent.
    send_hour: int = 6
    per_audience: int = 20


@dataclass(frozen=True)
class FeedRules:
    # Page caps of the paged feeds.
    page_caps: tuple[tuple[str, int], ...] = (("himalayas", 30), ("wfhng", 50))
    # Feed order of the daily union.
    source_ranks: tuple[tuple[str, int], ...] = (
        ("greenhouse", 1), ("himalayas", 2), ("wfhng", 3), ("remotive", 4),
    )
    remotive_categories: tuple[str, ...] = ("data", "software-development", "devops", "engineering")
    wfhng_company: str = "unknown"
    wfhng_location: str = "Remote (Africa friendly)"
    himalayas_default_location: str = "Worldwide"
    himalayas_default_currency: str = "USD"


@dataclass(frozen=True)
class LoadRules:
    # Column widths of the stored tables: a wider value makes a sighting invalid.
    max_title: int = 255
    max_company: int = 255
    max_url: int = 500
    max_salary_raw: int = 255
    # Locations are cut, not rejected; the column of `jobs` is narrower than that of `raw_jobs`.
    max_location: int = 500
    max_job_location: int = 255


@dataclass(frozen=True)
class SlugRules:
    min_length: int = 2
    max_length: int = 40


@dataclass(frozen=True)
class Settings:
    titles: TitleRules = field(default_factory=TitleRules)
    location: LocationRules = field(default_factory=LocationRules)
    seniority: SeniorityRules = field(default_factory=SeniorityRules)
    description: DescriptionRules = field(default_factory=DescriptionRules)
    salary: SalaryRules = field(default_factory=SalaryRules)
    score: ScoreRules = field(default_factory=ScoreRules)
    browse: BrowseRules = field(default_factory=BrowseRules)
    digest: DigestRules = field(default_factory=DigestRules)
    feeds: FeedRules = field(default_factory=FeedRules)
    load: LoadRules = field(default_factory=LoadRules)
    slugs: SlugRules = field(default_factory=SlugRules)


DEFAULT = Settings()

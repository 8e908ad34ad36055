"""Feed and company jobs over the real tables, checked against plain Python with json.loads."""

import datetime as dt
import json
import os
import re

import pytest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def strip_or(v):
    return v.strip() if isinstance(v, str) else ""


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")


def iso(v):
    if not isinstance(v, str) or not v or not ISO.match(v):
        return None
    try:
        d = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if d.tzinfo is not None:
        d = d.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return d


def norm_greenhouse(e):
    j = e["job"]
    if not isinstance(j, dict):
        return None
    company = strip_or(j.get("company_name")) or e["board"].title()
    loc = j.get("location")
    location = (loc.get("name") or "") if isinstance(loc, dict) else ""
    row = dict(title=strip_or(j.get("title")), company=company, url=strip_or(j.get("absolute_url")),
               location=location, posted_at=iso(j.get("updated_at")), is_remote="remote" in location.lower())
    return row if row["title"] and row["company"] and row["url"] else None


def norm_himalayas(e):
    j = e["job"]
    if not isinstance(j, dict):
        return None
    lr = j.get("locationRestrictions") or []
    lo, hi = j.get("minSalary"), j.get("maxSalary")
    sal = f"{lo}-{hi} {'USD' if j.get('currency') is None else j['currency']}" if lo and hi else ""
    pub = j.get("pubDate")
    posted = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(pub)) if pub else None
    row = dict(title=strip_or(j.get("title")), company=strip_or(j.get("companyName")),
               url=strip_or(j.get("applicationLink") or j.get("guid")),
               location=", ".join(x for x in lr if x is not None) or "Worldwide", salary_raw=sal,
               skills_raw=", ".join(j.get("categories") or []), description=j.get("description") or "",
               posted_at=posted)
    return row if row["title"] and row["company"] and row["url"] else None


def norm_remotive(e):
    j = e["job"]
    if not isinstance(j, dict) or e["board"] not in ("data", "software-development", "devops", "engineering"):
        return None
    row = dict(title=strip_or(j.get("title")), company=strip_or(j.get("company_name")), url=strip_or(j.get("url")),
               location=j.get("candidate_required_location") or "", salary_raw=j.get("salary") or "",
               skills_raw=", ".join(j.get("tags") or []), description=j.get("description") or "",
               posted_at=iso(j.get("publication_date")))
    return row if row["title"] and row["company"] and row["url"] else None


# Bodies made up for this test: the scan and the normalisers must agree on each.
ODD_BODIES = [
    ('{"jobs": [{"title": "T", "title": "Last", "companyName": "C", "guid": "g"}, 5, null]}', "ok", ["Last"]),
    ('{"jobs": [{"title": "T", "companyName": "C", "guid": "g", "minSalary": 1, "maxSalary": 2, "currency": ""}]}', "ok", ["T"]),
    ("{'jobs': [{'title': 'T', 'companyName': 'C', 'guid': 'g'}]}", "invalid_json", []),
    ('{"jobs": [{"title": "T", "companyName": "C", "guid": "g"}]}<html>', "invalid_json", []),
    ('{"jobs": [{"title": "T", "companyName": "C", "guid": "g"}]}]', "invalid_json", []),
    ('{"jobs": {"title": "T"}}', "no_job_array", []),
]


def test_odd_bodies(spark):
    from jobsift.operators.feeds import normalize_himalayas
    from jobsift.sources import feeds as src
    from jobsift.sources.tables import FEED_PAGES, keep_repeated_json_keys

    keep_repeated_json_keys(spark)
    when = dt.datetime(2026, 12, 1)
    rows = [(i, "daily-1", "daily", "himalayas", "list", "b", i + 1, None, 200, b, when) for i, (b, _, _) in enumerate(ODD_BODIES)]
    df = spark.createDataFrame(rows, FEED_PAGES)
    bad = {r["response_id"]: r["reason"] for r in src.quarantine_responses(df).collect()}
    scanned = {r["response_id"] for r in src.scan_board_payloads(df).collect()}
    found = normalize_himalayas(src.job_elements(df, "himalayas")).collect()
    for i, (_, state, titles) in enumerate(ODD_BODIES):
        assert bad.get(i, "ok") == state
        assert (i in scanned) == (state == "ok")
        assert [r["title"] for r in found if r["response_id"] == i] == titles
    assert [r["salary_raw"] for r in found] == ["", "1-2 "]

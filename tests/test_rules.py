"""Table-driven rule cases: each row is an input and the expected outputs."""


import pytest
from pyspark.sql import functions as F

from jobsift.functions import rules
from jobsift.functions.rubric import Rubric
from jobsift.operators import scoring

SALARY_CASES = [
    (None, None, None, "USD"),
    ("", None, None, "USD"),
    ("38500", 38500, 38500, "USD"),
    ("45,500 to 61,250 yearly", 45500, 61250, "USD"),
    ("72K / 95K", 72000, 95000, "USD"),
    ("GBP 52k", 52000, 52000, "GBP"),
    ("55000 EUR and £20000", 20000, 55000, "GBP"),
    ("€ 48.5k up to 0.06m", 48500, 60000, "EUR"),
    ("CAD66000/CAD81,000", 66000, 81000, "CAD"),
    ("15 per hour", None, None, "USD"),
    ("9999-10000-1000000-1000001", 10000, 1000000, "USD"),
    # A range that names its unit once, a number that is not exact in binary, a letter that is no unit.
    ("80-100k", 100000, 100000, "USD"),
    ("64.1k", 64099, 64099, "USD"),
    ("60000 monthly", None, None, "USD"),
    # Numbers that run together once the spaces are gone.
    ("31000 44000", None, None, "USD"),
    ("7.k 25K", None, None, "USD"),
    # Two dots, too much, and far too much.
    ("8.4.2k", None, None, "USD"),
    ("2M GBP", None, None, "GBP"),
    ("123456789012345678901K", None, None, "USD"),
]


LOCATION_CASES = [
    (None, True, False), ("", True, False), ("\n\t", True, False), ("Lisbon", False, False),
    ("In office, Lagos", False, False), ("HYBRID / Accra", False, False), ("Headquarters: Oslo", False, False),
    ("REMOTE", True, True), (" remote", True, False), ("Remote within Kenya", True, False),
    ("Global, any time zone", True, True), ("Africa Friendly team", True, True), ("International team", True, False),
    ("All countries of the EU", True, False), ("Anywhere, but on site twice a year", False, True),
]


def test_location_cases(spark):
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(LOCATION_CASES)], "i int, loc string")
    out = {r["i"]: r for r in df.select(
        "i", rules.location_eligible("loc").alias("e"), rules.unrestricted("loc").alias("u")
    ).collect()}
    for i, (loc, eligible, unrestricted) in enumerate(LOCATION_CASES):
        assert (out[i]["e"], out[i]["u"]) == (eligible, unrestricted), loc


DE, PM = "data engineering", "product management"
TITLE_CASES = [
    (None, False, "mid", DE), ("", False, "mid", DE), ("Nurse", False, "mid", DE),
    ("Data Engineer II", True, "mid", DE), ("Graduate Analytics Engineer", True, "junior", DE),
    ("Jr. Data Platform Engineer", True, "junior", DE), ("Staff ETL Developer", True, "senior", DE),
    ("Leader of Data Warehouse Engineers", True, "senior", DE), ("PRODUCT MANAGER, ETL", True, "manager", DE),
    ("Vice President, Product Management", True, "manager", PM), ("Internship: Product Manager", True, "intern", PM),
    ("International Sales Director", False, "intern", DE),
]


@pytest.fixture(scope="module")
def rubric(spark, sf0001):
    from jobsift.sources.tables import TableSet
    return Rubric.from_frame(TableSet(spark, sf0001).rubric_terms)


def test_title_cases(spark, rubric):
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(TITLE_CASES)], "i int, t string")
    out = {r["i"]: r for r in df.select(
        "i", rules.relevant_title("t").alias("rel"), rules.seniority("t").alias("lvl"),
        rubric.role_of(F.col("t")).alias("role"),
    ).collect()}
    for i, (t, rel, lvl, role) in enumerate(TITLE_CASES):
        assert (out[i]["rel"], out[i]["lvl"], out[i]["role"]) == (rel, lvl, role), t


BASE_HASH = "1380a67c9ad95c7286e70b56a67d6207cb211dd0d717ff1efc1ffc37ed632dd9"
HASH_CASES = [
    (("Data Engineer", "Stripe", "https://example.com/job/1"), True),
    (("\tdata engineer ", "stripe\n", " https://example.com/job/1"), True),
    (("Data Engineers", "tripe", "https://example.com/job/1"), True),
    (("Data  Engineer", "Stripe", "https://example.com/job/1"), False),
    (("Data Engineer", "Stripe Ltd", "https://example.com/job/1"), False),
    (("Data Engineer", "Stripe", "https://example.com/Job/1"), False),
]


def test_hash_cases(spark):
    df = spark.createDataFrame([(i, *r[0]) for i, r in enumerate(HASH_CASES)], "i int, t string, c string, u string")
    out = {r["i"]: r["h"] for r in df.select("i", rules.job_hash("t", "c", "u").alias("h")).collect()}
    for i, (row, same) in enumerate(HASH_CASES):
        assert (out[i] == BASE_HASH) == same, row
        assert len(out[i]) == 64 and out[i] == out[i].lower()


SCORE_CASES = [
    ("greenhouse", "Data Engineer", "<p>Python, SQL and Airflow</p>", False, 15, 25, 20, 60),
    ("greenhouse", "Data Engineer", None, False, 0, 25, 20, 45),
    ("greenhouse", "Senior Data Engineer", "Digital Delta team", False, 4, 10, 20, 34),
    ("himalayas", "Junior Data Engineer", "PostgreSQL, PySpark, GitHub", True, 20, 30, 28, 78),
    ("himalayas", "Junior Data Engineer",
     "python sql airflow dbt spark azure docker snowflake pandas databricks pipeline streamlit", True, 40, 30, 28, 98),
    ("wfhng", "Product Manager", "Own the roadmap and OKRs with stakeholders", False, 15, 0, 15, 30),
    ("wfhng", "ETL Developer", "", False, 0, 25, 15, 40),
]


def test_large_rubric(spark):
    terms = [("first", 1, "title", "engineer", 0), ("second", 2, "title", "nurse", 0)]
    terms += [(role, k, "skill", f"skill-{i}.", 1) for k, role in ((1, "first"), (2, "second")) for i in range(2_500)]
    big = Rubric.from_frame(spark.createDataFrame(terms, "role string, role_order int, kind string, term string, points int"))
    df = spark.createDataFrame([("Nurse", "Skill-7. and skill-2499. twice skill-7."), (None, None)], "t string, d string")
    role = big.role_of(F.col("t"))
    got = df.select(role, big.skill_points(role, F.col("t"), F.col("d")), big.matched_skills(role, F.col("t"), F.col("d"))).collect()
    assert (got[0][0], got[0][1], sorted(got[0][2])) == ("second", 2, ["skill-2499.", "skill-7."])
    assert tuple(got[1]) == ("first", 0, [])


def test_score_cases(spark, rubric):
    rows = []
    for i, (src, title, desc, salary, *_rest) in enumerate(SCORE_CASES):
        rows.append((i, src, title, desc, 50000.0 if salary else None, 70000.0 if salary else None,
                     "https://x.test/j", True))
    df = spark.createDataFrame(rows, "i int, source string, title string, raw_description string, "
                                     "salary_min double, salary_max double, url string, is_remote boolean")
    df = df.withColumn("experience_level", rules.seniority("title"))
    cols = scoring.score_columns(rubric)
    out = {r["i"]: r for r in df.select(
        "i", cols["skill_points"].alias("s"), cols["experience_points"].alias("e"),
        cols["quality_points"].alias("q"), scoring.total_score(rubric).alias("t"),
    ).collect()}
    for i, (*_x, s, e, q, t) in enumerate(SCORE_CASES):
        assert (out[i]["s"], out[i]["e"], out[i]["q"], out[i]["t"]) == (s, e, q, float(t)), SCORE_CASES[i]


DESCRIPTION_CASES = [
    (None, "", False, False),
    ("<p>Entry <b>level</b> role</p>", "Entry level role", True, False),
    ("<p>Entry-level, R&amp;D</p>", "Entry-level, R&D", False, False),
    ("&lt;p&gt;Mentor junior staff&lt;/p&gt;", "<p>Mentor junior staff</p>", True, False),
    ("<p>We offer visa sponsorship</p>", "We offer visa sponsorship", False, True),
    ("<div class='hybrid'>Async team</div>", "Async team", False, True),
    # Odd markup: comments, scripts, styles, legacy references, bare text.
    ("<!-- x --><script>var a = '<p>';</script><style>p{}</style><p> A &amp B </p>", "A & B", False, False),
    ("  plain   text  ", "plain   text", False, False),
    ("<p>&copy; 2026 &middot; caf&eacute;</p><p>&#8212;&#x41;</p>", "© 2026 · café —A", False, False),
    ("<p>&AMP; &COPY; &LT;b&GT;</p><SCRIPT>x</SCRIPT>", "& © <b>", False, False),
    ("R&D &amp legal & co", "R&D & legal & co", False, False),
]


def test_validation_reasons(spark):
    rows = [
        (1, "T", "C", "u", None, None), (2, None, "C", "u", None, None), (3, "", "C", "u", None, None),
        (4, "T", "", "u", None, None), (5, "T", "C", None, None, None), (6, "x" * 256, "C", "u", None, None),
        (7, "T", "C", "u" * 501, None, None), (8, "T", "C", "u", "s" * 256, None), (9, " ", " ", " ", None, "L" * 600),
    ]
    df = spark.createDataFrame(rows, "i int, title string, company string, url string, salary_raw string, location string")
    out = {r["i"]: r for r in df.select(
        "i", rules.invalid_reason("title", "company", "url", "salary_raw").alias("r"),
        rules.load_location("location").alias("loc"),
    ).collect()}
    assert [out[i]["r"] for i in range(1, 10)] == [
        None, "missing_title", "missing_title", "missing_company", "missing_url", "too_long", "too_long", "too_long", None,
    ]
    assert out[1]["loc"] == "" and len(out[9]["loc"]) == 500

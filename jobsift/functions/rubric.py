"""The skill rubric as Column expressions.

The rubric is a hand-written settings table: roles, each with title keywords,
priority skills and plain skills. It is read once and handed to the plan as one
array value, however many rows it has, so role classification, skill scoring and
skill matching are narrow projections: no join, no shuffle, no Python. The text
of a job is lower-cased once and then tested against every term of its role.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import lower_or_empty


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once per row however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def settings_array(rows: list[dict], row_type: str) -> Column:
    """Settings rows as one constant array<row_type> of the plan."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<{row_type}>")


@dataclass(frozen=True)
class RubricRole:
    role: str
    role_order: int
    title_terms: tuple[str, ...]
    # (term, points) rows of kind 'priority' or 'skill', one per table row.
    skill_rows: tuple[tuple[str, int], ...]


@dataclass(frozen=True)
class Rubric:
    roles: tuple[RubricRole, ...]

    @staticmethod
    def from_rows(rows) -> "Rubric":
        by_role: dict[str, dict] = {}
        for r in rows:
            entry = by_role.setdefault(r["role"], {"order": r["role_order"], "title": [], "skills": []})
            entry["order"] = min(entry["order"], r["role_order"])
            if r["kind"] == "title":
                entry["title"].append(r["term"])
            elif r["kind"] in ("priority", "skill"):
                entry["skills"].append((r["term"], int(r["points"])))
        roles = [
            RubricRole(name, e["order"], tuple(sorted(e["title"])), tuple(sorted(e["skills"])))
            for name, e in by_role.items()
        ]
        roles.sort(key=lambda x: (x.role_order, x.role))
        return Rubric(tuple(roles))

    @staticmethod
    def from_frame(terms: DataFrame) -> "Rubric":
        """Read the whole rubric table."""
        rows = terms.select("role", "role_order", "kind", "term", "points").dropDuplicates().collect()
        if not rows:
            raise ValueError("rubric is empty")
        return Rubric.from_rows([r.asDict() for r in rows])

    @property
    def default_role(self) -> str:
        return self.roles[0].role

    def role_of(self, title: Column) -> Column:
        """First role, by role order, with a title keyword in the lower-cased title."""
        keywords = settings_array(
            [{"role": r.role, "term": t} for r in self.roles for t in r.title_terms], "struct<role: string, term: string>"
        )
        found = with_value(F.lower(title), lambda low: F.filter(keywords, lambda k: low.contains(k["term"])))
        return F.coalesce(F.get(found, F.lit(0))["role"], F.lit(self.default_role))

    def _found_skills(self, role: Column, title: Column, description: Column) -> Column:
        """The role's skill rows whose term occurs in title + ' ' + description."""
        rows = settings_array(
            [{"role": r.role, "term": t, "points": p} for r in self.roles for t, p in r.skill_rows],
            "struct<role: string, term: string, points: int>",
        )
        text = F.struct(
            role.alias("role"),
            F.concat(lower_or_empty(title), F.lit(" "), lower_or_empty(description)).alias("words"),
        )
        return with_value(
            text, lambda job: F.filter(rows, lambda s: (s["role"] == job["role"]) & job["words"].contains(s["term"]))
        )

    def skill_points(self, role: Column, title: Column, description: Column, cap: int = 40) -> Column:
        """Points of the role's skill rows found in title + ' ' + description, capped.

        0 when the description is null or ''. Each table row counts once.
        """
        total = F.aggregate(
            self._found_skills(role, title, description), F.lit(0), lambda points, s: points + s["points"]
        )
        no_text = description.isNull() | (description == F.lit(""))
        return F.when(no_text, F.lit(0)).otherwise(F.least(total, F.lit(cap))).cast("int")

    def matched_skills(self, role: Column, title: Column, description: Column) -> Column:
        """Distinct skill terms of the role found in title + ' ' + description."""
        return F.array_distinct(F.transform(self._found_skills(role, title, description), lambda s: s["term"]))

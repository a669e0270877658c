"""The change journal, team turnover, standard spellings and collaboration groups."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from scholarlake import entrypoints as E
from scholarlake.operators.spelling import folded, standardise_values
from scholarlake.plans.people import collaboration_groups
from scholarlake.sources.tables import read_tables
from tests import builders as B
from tests.conftest import normalise

CHANGED = ("researcher", "project", "researcher_project", "researcher_event")


def rows(df, table):
    found = normalise(df.collect())
    return sorted(set(found), key=repr) if table.startswith("researcher_") else found


def test_spelling_variants_become_the_standard_value(spark, tmp_path):
    # Made-up variants: case, decomposed accents, outer no-break space; inner space counts.
    stored = ["Disponível", "DISPONIVEL", "Disponi\u0301vel", "\u00a0em uso\u3000", "Em  Uso", "\u2003", None]
    tables = B.tables(spark, equipment=[B.equipment(k, "E", 1, v) for k, v in enumerate(stored)])
    got = {r.row_id: r.new_value for r in standardise_values(tables, str(tmp_path / "a")).collect()}
    assert got == {1: "Disponível", 2: "Disponível", 3: "Em Uso"}
    again = {name: spark.read.parquet(str(tmp_path / "a" / "tables" / name)) for name in
             ("equipment", "project", "researcher", "report", "publication")}
    assert standardise_values(again, str(tmp_path / "b")).count() == 0
    assert folded("\u202f\u00c1 ") == "a"


def test_groups_need_two_joint_publications(spark, tmp_path):
    people = [B.researcher(k, "Same Name") for k in range(1, 7)]
    papers = [[1, 2], [2, 1, 1], [2, 3], [3, 2, 99], [4, 5], [5, 6], [4, 99], [4, 99], []]
    p = B.portfolio(spark, researcher=people, publication=[B.publication(k, "T", a) for k, a in enumerate(papers)])
    assert normalise(collaboration_groups(p, str(tmp_path)).collect()) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_groups_equal_those_of_a_direct_search(spark, folder):
    known = {r[0] for r in read_tables(spark, folder)["researcher"].select("researcher_id").collect()}
    shared = Counter()
    for r in read_tables(spark, folder)["publication"].select("author_ids").collect():
        shared.update(combinations(sorted(known & set(r.author_ids or ())), 2))
    near = defaultdict(set)
    for (a, b), n in shared.items():
        if n >= 2:
            near[a].add(b)
            near[b].add(a)
    want, seen = [], set()
    for first in sorted(near):
        group, queue = set(), [first] if first not in seen else []
        while queue:
            node = queue.pop()
            if node not in group:
                group.add(node)
                queue += near[node]
        seen |= group
        want += [(node, first, len(group)) for node in group]
    assert normalise(E.collaboration_groups(spark, folder).collect()) == normalise(want)

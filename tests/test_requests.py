"""Compare the named draft queries with a brute-force reference implementation that tries every hero."""

import json
import pickle
from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest

from pickwise.model.network import Architecture, Network
from pickwise.queries import requests
from pickwise.sources.heroes import read_heroes
from pickwise.sources.registry import ModelRegistry
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    record,
    read_table_rows,
    collect_tuples,
    write_tables,
)


class ReferenceScorer:
    def __init__(self, data_dir):
        self.folder = data_dir
        self.networks = by_hand.ReferenceNetwork.all_in(data_dir)
        heroes = sorted(
            read_table_rows(data_dir, "heroes"), key=lambda hero: hero["hero_id"]
        )
        self.ids = {hero["localized_name"]: hero["hero_id"] for hero in heroes}
        self.listed = [
            hero["hero_id"] for hero in heroes if 1 <= hero["hero_id"] <= 138
        ]
        self.requests = {
            row["request_id"]: row
            for row in read_table_rows(data_dir, "draft_requests")
        }
        self._chance = cache(
            lambda model_ref, draft: self.networks[model_ref].win_probability(
                list(draft)
            )
        )

    def chance(self, model_ref, draft, slot=0):
        """Return the win probability of the team that ``slot`` belongs to."""
        radiant_probability = self._chance(
            model_ref, tuple(hero or 0 for hero in draft)
        )
        return radiant_probability if slot < 5 else 1 - radiant_probability

    def status(self, request):
        names = request["hero_names"]
        if request["model_ref"] not in self.networks:
            return "unknown_model"
        if names is None or len(names) != 10:
            return "bad_length"
        if None in names:
            return "open_slot"
        if any(name not in self.ids for name in names):
            return "unknown_name"
        return (
            "ok"
            if all(0 <= self.ids[name] <= 138 for name in names)
            else "hero_not_in_model"
        )

    def usable(self):
        for request_id, request in self.requests.items():
            if self.status(request) in ("ok", "open_slot"):
                draft = [
                    None if name is None else self.ids.get(name, -1)
                    for name in request["hero_names"]
                ]
                if all(hero is None or 0 <= hero <= 138 for hero in draft):
                    yield request_id, request["model_ref"], draft

    def best_picks(self, model_ref, draft, slot):
        available = [hero for hero in self.listed if hero not in draft]
        candidates = [
            (
                hero,
                self.chance(model_ref, [*draft[:slot], hero, *draft[slot + 1 :]], slot),
            )
            for hero in available
        ]
        return sorted(candidates, key=lambda candidate: -candidate[1])


@pytest.fixture(scope="module", params=["tiny_dir", "awkward_dir", "empty_dir"])
def scorer(request):
    return ReferenceScorer(request.getfixturevalue(request.param))


def test_score_named_drafts(spark, scorer, monkeypatch):
    expected = []
    for request_id, request in scorer.requests.items():
        status = scorer.status(request)
        draft = (
            [scorer.ids[name] for name in request["hero_names"]]
            if status == "ok"
            else None
        )
        expected.append(
            (
                request_id,
                status,
                draft,
                draft and scorer.chance(request["model_ref"], draft),
            )
        )
    assert_same_rows(
        collect_tuples(requests.score_named_drafts(spark, scorer.folder)), expected
    )

    monkeypatch.setattr("pickwise.sources.shelf.HELD_BYTES", 1)
    assert_same_rows(
        collect_tuples(requests.score_named_drafts(spark, scorer.folder)), expected
    )


def test_backtest_pick_suggestions(spark, tiny_dir, empty_dir, tmp_path):
    scorer = ReferenceScorer(tiny_dir)
    unlisted_hero = min(set(range(1, 139)) - set(scorer.listed))
    drafts = [scorer.listed[start : start + 10] for start in (0, 0, 30)]
    drafts += [
        [*drafts[0][:4], 0, *drafts[0][5:9], drafts[0][0]],
        [*drafts[2][:9], unlisted_hero],
    ]
    matches = [
        record(
            1,
            radiant_win=i % 2 == 0,
            radiant_team=str(draft[:5])[1:-1],
            dire_team=str(draft[5:])[1:-1],
        )
        for i, draft in enumerate(drafts)
    ]
    lines = [
        {"file_name": "test.txt", "line_no": n, "line_text": json.dumps(match)}
        for n, match in enumerate(matches)
    ]
    picks_by_rank = defaultdict(list)
    for (draft, match), slot in product(zip(drafts, matches), (4, 9)):
        ranking = scorer.best_picks(
            "model:v1", [*draft[:slot], None, *draft[slot + 1 :]], slot
        )
        for rank, (hero, probability) in enumerate(ranking, 1):
            if hero == draft[slot]:
                picks_by_rank[rank].append(
                    (match["radiant_win"] == (slot == 4), probability, ranking[0][1])
                )
    expected = [
        (key, len(picks), sum(won for won, *_ in picks), *np.mean(picks, axis=0)[1:])
        for key, picks in picks_by_rank.items()
    ]
    data_dir = write_tables(tmp_path, {"dataset_lines": lines}, others_from=tiny_dir)
    assert sum(map(len, picks_by_rank.values())) == 7
    assert_same_rows(
        collect_tuples(requests.backtest_pick_suggestions(spark, data_dir)), expected
    )
    assert collect_tuples(requests.backtest_pick_suggestions(spark, empty_dir)) == []


def test_pick_contributions(spark, scorer):
    expected = [
        (
            request_id,
            slot,
            hero,
            scorer.chance(model_ref, draft, slot),
            scorer.chance(model_ref, [*draft[:slot], 0, *draft[slot + 1 :]], slot),
        )
        for request_id, model_ref, draft in scorer.usable()
        if None not in draft
        for slot, hero in enumerate(draft)
    ]
    assert_same_rows(
        collect_tuples(requests.pick_contributions(spark, scorer.folder)), expected
    )


def test_suggest_last_pick(spark, scorer):
    expected = [
        (request_id, rank, draft.index(None), *pick)
        for request_id, model_ref, draft in scorer.usable()
        if draft.count(None) == 1
        for rank, pick in enumerate(
            scorer.best_picks(model_ref, draft, draft.index(None))[:5], start=1
        )
    ]
    assert_same_rows(
        collect_tuples(requests.suggest_last_pick(spark, scorer.folder)), expected
    )


def test_complete_drafts_greedily(spark, scorer):
    expected = []
    for request_id, model_ref, draft in scorer.usable():
        if open_slots := [slot for slot, hero in enumerate(draft) if hero is None]:
            for slot in open_slots:
                draft[slot] = next(
                    (hero for hero, _ in scorer.best_picks(model_ref, draft, slot)), 0
                )
            expected.append(
                (request_id, len(open_slots), draft, scorer.chance(model_ref, draft))
            )
    assert_same_rows(
        collect_tuples(requests.complete_drafts_greedily(spark, scorer.folder)),
        expected,
    )


def test_breaks_ties_by_lowest_id_and_pads_when_no_heroes_remain(spark, tmp_path):
    architecture = Architecture(2, (2,), (2,))
    ModelRegistry(spark, tmp_path).export(
        "undecided", Network(architecture, np.zeros(architecture.size))
    )
    heroes = [
        {"hero_id": hero, "hero_name": name, "localized_name": name}
        for hero, name in zip((9, 4, 6), "abc")
    ]
    drafts = [
        ["a"] * 9 + [None],
        [None] + ["a"] * 7 + [None, None],
        ["a", "b", "c"] * 3 + [None],
    ]
    request_rows = [
        {"request_id": n, "model_ref": "undecided", "hero_names": names}
        for n, names in enumerate(drafts)
    ]
    data_dir = write_tables(
        tmp_path, {"heroes": heroes, "draft_requests": request_rows}
    )

    assert sorted(collect_tuples(requests.suggest_last_pick(spark, data_dir))) == [
        (0, 1, 9, 4, 0.5),
        (0, 2, 9, 6, 0.5),
    ]
    assert sorted(
        collect_tuples(requests.complete_drafts_greedily(spark, data_dir))
    ) == [
        (0, 1, [9] * 9 + [4], 0.5),
        (1, 3, [4] + [9] * 7 + [6, 0], 0.5),
        (2, 1, [9, 4, 6] * 3 + [0], 0.5),
    ]


def test_hero_ids_are_validated_per_model(spark, tmp_path):
    for model_ref, num_heroes in [("old", 5), ("new", 200)]:
        architecture = Architecture(2, (2,), (2,), num_heroes=num_heroes)
        ModelRegistry(spark, tmp_path).export(
            model_ref, Network(architecture, np.zeros(architecture.size))
        )
    heroes = [
        {"hero_id": hero, "hero_name": name, "localized_name": name}
        for hero, name in zip((1, 150), "ab")
    ]
    cases = [
        (model_ref, ["a"] * 9 + [last_pick])
        for last_pick in ("b", None)
        for model_ref in ("old", "new")
    ]
    request_rows = [
        {"request_id": n, "model_ref": ref, "hero_names": names}
        for n, (ref, names) in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path, {"heroes": heroes, "draft_requests": request_rows}
    )

    statuses = [
        row[1]
        for row in sorted(collect_tuples(requests.score_named_drafts(spark, data_dir)))
    ]
    assert statuses == ["hero_not_in_model", "ok", "open_slot", "open_slot"]
    assert collect_tuples(requests.suggest_last_pick(spark, data_dir)) == [
        (3, 1, 9, 150, 0.5)
    ]


def test_read_heroes_maps_api_response_to_table_schema(spark, tmp_path):
    api_response = [
        {
            "id": 3,
            "name": "river_warden",
            "localized_name": "River Warden",
            "roles": ["Support"],
            "legs": 2,
        }
    ]
    (tmp_path / "heroes.json").write_text(json.dumps(api_response, indent=2))
    heroes_df = read_heroes(spark, tmp_path / "heroes.json")
    assert collect_tuples(heroes_df) == [
        (3, "river_warden", "River Warden", None, ["Support"])
    ]


def test_model_store_has_only_requested_models_and_no_weights_on_driver(
    spark, tiny_dir
):
    requests_df = spark.createDataFrame(
        [("model:v2",), ("model:v2",), ("unsaved",), (None,)], "model_ref string"
    )
    registry = ModelRegistry(spark, tiny_dir)
    model_store = registry.shelf(requests_df)
    assert (
        list(model_store.architectures) == ["model:v2"]
        and len(pickle.dumps(model_store)) < 1000
    )
    assert np.array_equal(
        model_store["model:v2"].parameters, registry.load("model:v2").parameters
    )

"""Seeded test tables with a high rate of edge cases. All data is synthetic, including the malformed strings."""

import datetime as dt
import json
import math
import random

from pickwise.model.settings import CONFIG_KEYS, FULL_GRID
from tests.helpers import IN_TRAINING_PATCH, at, record, stored_file

BAD_TEAMS = [
    None,
    "",
    " ",
    "1",
    "1,2,3,4",
    "1,2,3,4,5,6",
    "1,2,3,4,5,",
    "1,,3,4,5",
    "1,2,x,4,5",
    "1,2,3.0,4,5",
    "1,2,3,4,5\n",
    "1,2,\t3,4,5",
    "1,2,٣,4,5",
    "1,2,1234567890,4,5",
    "1,2,- 3,4,5",
    ",".join(["7"] * 3000),
]
EDGE_CASE_TEAMS = [
    " 1 , +2,3 ,004,5 ",
    "0,0,0,0,0",
    "-0,3,3,3,7",
    "-4,1,2,3,5",
    "139,1,2,3,5",
    "999999999,-999999999,1,2,138",
]
PATCH_BOUNDARIES = [
    boundary + offset
    for boundary in (1664236800, 1669680000, 1678060800)
    for offset in (-1, 0, 1)
]
EDGE_CASE_HEROES = {
    -4: "Below",
    0: "Nobody",
    11: "Twin",
    12: "Twin",
    13: "twin",
    150: "Néw",
    2**40: "Beyond",
}
HERO_NAMES = {hero_id: f"Hero {hero_id}" for hero_id in range(1, 11)} | EDGE_CASE_HEROES


def tables():
    rng = random.Random(7)
    return {
        "match_feed": _generate_feed(rng),
        "stored_files": _generate_store(rng),
        "dataset_lines": _generate_dataset(rng),
        "parsed_listing": [
            {"match_id": _generate_match_id(rng), "listed_at": at(rng.randrange(3))}
            for _ in range(400)
        ],
        "draft_requests": _generate_requests(rng),
        "training_runs": _generate_runs(rng),
        "run_metrics": _generate_metrics(rng),
        "prediction_log": _generate_predictions(rng),
        "heroes": [
            {"hero_id": hero_id, "hero_name": f"hero_{hero_id}", "localized_name": name}
            for hero_id, name in HERO_NAMES.items()
        ],
        "game_patches": [
            {"patch_name": "always", "start_date": None, "end_date": None},
            {
                "patch_name": "early",
                "start_date": None,
                "end_date": dt.date(2022, 11, 29),
            },
            {
                "patch_name": "middle",
                "start_date": dt.date(2022, 11, 29),
                "end_date": dt.date(2023, 3, 6),
            },
            {"patch_name": "late", "start_date": dt.date(2023, 3, 6), "end_date": None},
            {
                "patch_name": "one_second",
                "start_date": dt.date(2023, 3, 6),
                "end_date": dt.date(2023, 3, 6),
            },
            {
                "patch_name": "reversed",
                "start_date": dt.date(2024, 1, 1),
                "end_date": dt.date(2020, 1, 1),
            },
        ],
    }


def _generate_match_id(rng):
    return rng.choice([1, 2**33, 2**62]) + rng.randrange(1100)


def _team(rng):
    if rng.random() < 0.2:
        return rng.choice(rng.choice([BAD_TEAMS, EDGE_CASE_TEAMS]))
    return ",".join(map(str, rng.sample(range(1, rng.choice([7, 30])), 5)))


def _generate_match(rng, match_id):
    return {
        "match_id": match_id,
        "radiant_win": rng.choice([True, True, True, False, False, None]),
        "start_time": rng.choice(
            [
                rng.choice([None, -5, 0, 2**33, *PATCH_BOUNDARIES]),
                IN_TRAINING_PATCH + 20_000 * rng.randrange(90),
            ]
        ),
        "avg_rank_tier": rng.choice([None, -3, 29, 30, 59, 60, 61, 75, 80]),
        "cluster_id": rng.choice([None, 1, 1, 1, 2, 2**40]),
        "radiant_team": _team(rng),
        "dire_team": _team(rng),
    }


def _generate_feed(rng):
    versions = [
        _generate_match(rng, _generate_match_id(rng)) | {"fetched_at": at(minute)}
        for minute in range(2600)
    ]
    rows = versions + rng.choices(versions, k=100) + versions[:1] * 1300
    rng.shuffle(rows)
    return rows


def _element(rng):
    element = _generate_match(
        rng, 77 if rng.random() < 0.2 else _generate_match_id(rng)
    )
    if rng.random() < 0.2:
        key = rng.choice([*element, "Match_ID", "", "é", "a.b"])
        element[key] = rng.choice(
            [None, 0, 1, 2, -7, 60.0, "60", True, [1, 2], {"match_id": 5}, 2**31, 2**63]
        )
    if rng.random() < 0.1:
        del element[rng.choice(list(element))]
    return (
        rng.choice([None, 4, "error", json.dumps(element), [element]])
        if rng.random() < 0.05
        else element
    )


def _generate_store(rng):
    batches = [
        [_element(rng) for _ in range(rng.choice([0, 1, 2, 40, 400]))]
        for _ in range(30)
    ]
    files = [
        stored_file(f"{index}.json", batch, rng.choice([0, 1300, 9000]))
        for index, batch in enumerate(batches)
    ]
    malformed = [
        "",
        "null",
        '{"match_id": 1}',
        '[{"match_id": 1}',
        '[{"match_id": 1}] x',
        '[{"match_id": 1}],[]',
        "[]]",
    ]
    files += [
        stored_file(f"{100 + index}.json", payload)
        for index, payload in enumerate(malformed)
    ]
    invalid_names = [
        "3.json.bak",
        "x3.json",
        "3.JSON",
        "-3.json",
        ".json",
        "3[1].json",
        "3*.json",
        "3 at 12:30.json",
    ]
    files += [stored_file(name, [record(3)]) for name in invalid_names]
    pretty_json = json.dumps([{"match_id": 900}, {"match_id": 899}], indent=2)
    state = {"earliest": 500, "latest": 2**33 + 900}
    return [
        *files,
        stored_file("900.json", pretty_json),
        stored_file("0900.json", pretty_json),
        stored_file("cache.json", state),
    ]


def _generate_dataset(rng):
    sizes = {
        "train-2.txt": 4000,
        "train-10.txt": 300,
        "training": 50,
        "val.txt": 400,
        "test.txt": 200,
        "Train.txt": 9,
    }
    malformed = [
        "",
        " ",
        '{"match_id": 1',
        '{"match_id": 1} x',
        '{"match_id": 1}, {"match_id": 2}',
    ]
    return [
        {
            "file_name": name,
            "line_no": line_no + 1,
            "line_text": (
                rng.choice(malformed)
                if rng.random() < 0.03
                else json.dumps(_element(rng))
            ),
        }
        for name, size in sizes.items()
        for line_no in range(size)
    ]


def _generate_requests(rng):
    valid_names = [name for hero_id, name in HERO_NAMES.items() if 0 <= hero_id < 139]
    rows = []
    for request_id in range(120):
        names = rng.sample(valid_names, 10) if request_id % 3 else valid_names[:10]
        for slot in rng.sample(range(10), rng.choice([0, 0, 0, 1, 1, 1, 2, 10])):
            names[slot] = None
        if rng.random() < 0.25:
            names[rng.randrange(10)] = rng.choice(
                ["hero 1", "Hero 1 ", "", "Néw", "Below", "Beyond", "Hero 2"]
            )
        if rng.random() < 0.1:
            names = rng.choice([None, [], names[:9], [*names, "Twin"]])
        model_ref = rng.choice(
            [
                None,
                "model:v0",
                *(f"model:v{version}" for version in (1, 1, 2, 2, 3, 3, 4, 4)),
            ]
        )
        rows.append(
            {
                "request_id": request_id,
                "model_ref": model_ref,
                "hero_names": names,
                "requested_at": at(0),
            }
        )
    return rows + rng.choices(rows, k=40)


def _generate_config(rng):
    config = {
        CONFIG_KEYS[name].key: rng.choice(values[:2])
        for name, values in FULL_GRID.values.items()
    }
    config |= {
        "data.batch_size": 128,
        "model.learning_rate": 0.001,
        "data.artifact_id": "matches:v1",
    }
    for key, _ in rng.sample(list(CONFIG_KEYS.values()), rng.choice([0, 0, 1, 4])):
        config[key] = rng.choice(
            [
                None,
                1,
                128.0,
                "128",
                True,
                [],
                [32, None],
                [32, 1.5],
                2**31,
                {"desc": "x"},
            ]
        )
    for key in rng.sample(list(config), rng.choice([0, 1])):
        del config[key]
    text = json.dumps(
        {
            key: {"value": value} if rng.random() < 0.3 else value
            for key, value in config.items()
        }
    )
    return (
        rng.choice([None, "", "[]", "7", "{}", text[:30], text + "}"])
        if rng.random() < 0.15
        else text
    )


def _generate_runs(rng):
    return [
        {
            "run_id": run_id,
            "sweep_id": rng.choice([None, 1, 1, 1, 1, 2, 3]),
            "run_state": rng.choice(["finished", "running", "crashed", "Finished"]),
            "config_json": _generate_config(rng),
            "created_at": at(run_id),
        }
        for run_id in range(150)
    ]


def _generate_metrics(rng):
    rows = []
    for run_id in range(10, 160):
        step = rng.choice([1, 30_000, 2**24])
        for position in range(rng.choice([1, 4, 12, 40, 100])):
            for minute in range(rng.choice([1, 1, 2])):
                loss = round(1 - 0.01 * position + 0.01 * rng.randrange(4), 2)
                if rng.random() < 0.25:
                    loss = rng.choice([math.nan, math.inf, -math.inf, *[None] * 20])
                rows.append(
                    {
                        "run_id": run_id,
                        "epoch_no": position * step,
                        "val_loss": loss,
                        "logged_at": at(minute),
                    }
                )
    return rows + rng.choices(rows, k=100)


def _generate_predictions(rng):
    edge_cases = [
        None,
        math.nan,
        math.inf,
        -0.25,
        -0.0,
        0.0,
        1e-45,
        0.1,
        0.3,
        0.5,
        0.7,
        1.0,
        1.5,
    ]
    return [
        {
            "run_id": rng.choice([1, rng.randrange(400)]),
            "epoch_no": rng.randrange(3),
            "match_id": _generate_match_id(rng),
            "win_probability": rng.choice([rng.choice(edge_cases), rng.random()]),
            "radiant_win": rng.choice([True, True, False, False, None]),
            "logged_at": at(0),
        }
        for _ in range(2500)
    ]

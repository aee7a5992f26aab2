"""Row-by-row Python reference implementations used to verify the library's Spark jobs."""

import json
import math
import re

import numpy as np

from tests.helpers import read_table_rows


def parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def int_or_none(value, bits):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def read_record(element):
    if (
        not isinstance(element, dict)
        or int_or_none(element.get("match_id"), 64) is None
    ):
        return None
    radiant_win = element.get("radiant_win")
    return {
        "match_id": element["match_id"],
        **{
            key: element[key] if isinstance(element.get(key), str) else None
            for key in ("radiant_team", "dire_team")
        },
        "avg_rank_tier": int_or_none(element.get("avg_rank_tier"), 32),
        "radiant_win": (
            bool(radiant_win)
            if type(radiant_win) in (bool, int) and radiant_win in (0, 1)
            else None
        ),
        "start_time": int_or_none(element.get("start_time"), 64),
    }


def parse_stored_records(file_name, payload):
    """Return (element_no, match_id, element) for each record of a readable batch file, or None for any other file."""
    batch = parse_json(payload)
    if not re.fullmatch(r"[0-9]+\.json", file_name) or not isinstance(batch, list):
        return None
    return [
        (index, element["match_id"], element)
        for index, element in enumerate(batch)
        if read_record(element)
    ]


def canonicalize(record):
    """Serialize a record or JSON string with normalized whitespace, escaping and key order."""
    return record and json.dumps(
        json.loads(record) if isinstance(record, str) else record, sort_keys=True
    )


def parse_team(text):
    entries = (text or "").split(",")
    return (
        [int(entry) for entry in entries]
        if all(re.fullmatch(" *[+-]?[0-9]{1,9} *", e) for e in entries)
        else None
    )


def valid_draft(match):
    radiant = parse_team(match["radiant_team"]) or []
    dire = parse_team(match["dire_team"]) or []
    return radiant + dire if len(radiant) == len(dire) == 5 else None


def scorable_draft(match):
    draft = valid_draft(match)
    return draft if draft and all(0 <= hero <= 138 for hero in draft) else None


def swap_teams(draft):
    return draft[5:] + draft[:5]


def read_latest_matches(folder):
    feed_rows = sorted(
        read_table_rows(folder, "match_feed"), key=lambda row: row["fetched_at"]
    )
    return list({row["match_id"]: row for row in feed_rows}.values())


def find_patches(match, patches):
    def to_epoch(date, default):
        return default if date is None else (date.toordinal() - 719_163) * 86_400

    return [
        patch["patch_name"]
        for patch in patches
        if match["start_time"] is not None
        and to_epoch(patch["start_date"], -math.inf)
        <= match["start_time"]
        <= to_epoch(patch["end_date"], math.inf)
    ]


def is_example(match):
    return (
        bool(scorable_draft(match))
        and match["radiant_win"] is not None
        and (match["avg_rank_tier"] or 0) >= 30
    )


def read_dataset_examples(folder, split):
    """Return (draft, label) for each line of the split that passes the training filter."""
    lines = (
        line
        for line in read_table_rows(folder, "dataset_lines")
        if line["file_name"].startswith(split)
    )
    matches = filter(
        None, (read_record(parse_json(line["line_text"])) for line in lines)
    )
    return [
        (valid_draft(match), float(match["radiant_win"]))
        for match in matches
        if is_example(match) and 1669680000 <= (match["start_time"] or 0) <= 1678060800
    ]


def mean_loss(pairs):
    """Return the mean cross-entropy of (win probability, label) pairs."""
    return float(
        np.mean(
            [
                -math.log(probability if label else 1 - probability)
                for probability, label in pairs
            ]
        )
    )


class ReferenceNetwork:
    """Reference implementation of a saved model's forward pass, computed one draft slot at a time."""

    def __init__(self, settings, tensors):
        self.settings, self.tensors = settings, tensors

    @classmethod
    def all_in(cls, folder):
        tensors = {}
        for row in read_table_rows(folder, "model_weights"):
            tensors.setdefault(row["model_ref"], {})[row["tensor_name"]] = np.reshape(
                row["weights"], row["dims"]
            )
        return {
            row["model_ref"]: cls(row, tensors[row["model_ref"]])
            for row in read_table_rows(folder, "saved_models")
        }

    def layer(self, name, vector):
        return self.tensors[f"{name}.weight"] @ vector + self.tensors[f"{name}.bias"]

    def block(self, index, slots):
        edge_types = ["self"] + [
            kind
            for kind in ("teammate", "opponent")
            if self.settings[f"{kind}_connections"]
        ]
        mixed = [self.tensors[f"graph.{index}.mix.bias"]] * 10
        for edge_type, weight in zip(
            edge_types, self.tensors[f"graph.{index}.mix.weight"]
        ):
            messages = [
                np.maximum(self.layer(f"graph.{index}.{edge_type}", vector), 0)
                for vector in slots
            ]
            for slot in range(10):
                neighbors = {
                    "self": [slot],
                    "teammate": [
                        other
                        for other in range(10)
                        if other // 5 == slot // 5 and other != slot
                    ],
                    "opponent": [
                        other for other in range(10) if other // 5 != slot // 5
                    ],
                }[edge_type]
                mixed[slot] = mixed[slot] + weight * sum(
                    messages[other] for other in neighbors
                ) / len(neighbors)
        return mixed

    def team_vectors(self, draft):
        slots = self.tensors["embedding"][draft]
        for index in range(len(self.settings["graph_layers"])):
            slots = self.block(index, slots)
        slots = np.maximum(slots, 0)
        return sum(slots[:5]), sum(slots[5:])

    def head(self, vector):
        for index in range(len(self.settings["dense_layers"])):
            vector = np.maximum(self.layer(f"dense.{index}", vector), 0)
        return self.layer("output", vector)[0]

    def win_probability(self, draft):
        radiant, dire = self.team_vectors(draft)
        logit = self.head(radiant - dire) - (
            self.head(dire - radiant) if self.settings["is_symmetric"] else 0
        )
        return 1 / (1 + math.exp(-logit))

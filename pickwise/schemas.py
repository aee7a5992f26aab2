"""Schemas for match records and for the tables that the jobs read and write."""

# Known fields of a match record; records may also contain arbitrary extra keys.
RECORD_FIELDS = {
    "match_id": "bigint",
    "radiant_win": "boolean",
    "start_time": "bigint",
    "duration": "int",
    "lobby_type": "int",
    "game_mode": "int",
    "avg_rank_tier": "int",
    "cluster_id": "bigint",
    "radiant_team": "string",
    "dire_team": "string",
}

# Fields used by compaction and training, in addition to match_id.
CORE_FIELDS = (
    "radiant_team",
    "dire_team",
    "avg_rank_tier",
    "radiant_win",
    "start_time",
)


def record_schema(*fields: str) -> str:
    return ", ".join(f"{field} {RECORD_FIELDS[field]}" for field in fields)


# Timestamps are timezone-naive and represent UTC.
TABLES = {
    "match_feed": f"{record_schema(*RECORD_FIELDS)}, fetched_at timestamp_ntz",
    "stored_files": "file_name string, payload string, written_at timestamp_ntz",
    "dataset_lines": "file_name string, line_no bigint, line_text string",
    "parsed_listing": "match_id bigint, listed_at timestamp_ntz",
    "draft_requests": "request_id bigint, model_ref string, hero_names array<string>, requested_at timestamp_ntz",
    "training_runs": "run_id bigint, sweep_id bigint, run_state string, config_json string, created_at timestamp_ntz",
    "run_metrics": "run_id bigint, epoch_no int, train_loss double, val_loss double, logged_at timestamp_ntz",
    "prediction_log": (
        "run_id bigint, epoch_no int, match_id bigint, win_probability float, radiant_win boolean, "
        "logged_at timestamp_ntz"
    ),
    "embedding_log": "run_id bigint, epoch_no int, hero_id bigint, embedding array<float>",
    "heroes": "hero_id bigint, hero_name string, localized_name string, primary_attr string, hero_roles array<string>",
    "game_patches": "patch_name string, start_date date, end_date date",
    "saved_models": (
        "model_ref string, is_symmetric boolean, teammate_connections boolean, opponent_connections boolean, "
        "embedding_size int, graph_layers array<int>, dense_layers array<int>"
    ),
    "model_weights": "model_ref string, tensor_name string, dims array<int>, weights array<float>",
    "model_versions": "model_ref string, run_id bigint, epoch_no int, val_loss double, config_json string",
    "histogram_log": (
        "model_ref string, split string, bin_no int, lower_edge double, upper_edge double, outputs bigint"
    ),
    "linear_models": (
        "model_ref string, weight_decay double, examples bigint, train_loss double, val_loss double, l1_penalty double"
    ),
    "linear_paths": (
        "model_ref string, penalty double, l1_ratio double, weights array<double>, nonzero_weights int, "
        "train_examples bigint, val_examples bigint, val_loss double, is_best boolean"
    ),
    "hero_weights": "model_ref string, hero_id bigint, picks bigint, weight double",
    "dataset_manifests": (
        "location string, version string, split string, files bigint, line_count bigint, records bigint, "
        "matches bigint, min_match_id bigint, max_match_id bigint, misplaced bigint"
    ),
}

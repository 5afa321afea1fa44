"""Published column contracts of the three hourly marts."""

from __future__ import annotations

_METRICS = [
    ("prediction_count", "bigint"),
    ("avg_predicted_delay_seconds", "decimal(37,2)"),
    ("median_predicted_delay_seconds", "decimal(22,2)"),
    ("pct_predicted_late", "decimal(23,2)"),
    ("pct_predicted_early", "decimal(23,2)"),
    ("pct_roughly_on_time", "decimal(23,2)"),
]

MART_CONTRACTS = {
    "route_delay_summary": [
        ("route_id", "string"),
        ("predicted_arrival_date_ny", "date"),
        ("predicted_arrival_hour_ny", "int"),
        ("predicted_arrival_hour_ts_ny", "timestamp"),
        *_METRICS,
    ],
    "stop_route_delay_summary": [
        ("stop_id", "string"),
        ("route_id", "string"),
        ("predicted_arrival_date_ny", "date"),
        ("predicted_arrival_hour_ny", "int"),
        *_METRICS,
    ],
    "stop_delay_summary": [
        ("stop_id", "string"),
        ("predicted_arrival_date_ny", "date"),
        ("predicted_arrival_hour_ny", "int"),
        *_METRICS,
    ],
}

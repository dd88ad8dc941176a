"""Column-level functions: time, message parsing, numeric texts and label scales."""

from roadflow.functions.labels import band_color, congestion_label, severity_color, severity_rank, traffic_level
from roadflow.functions.messages import (incident_body, incident_date, incident_time, incident_timestamp, occurred_at,
                                        reported_wall_time, split_incident_message)
from roadflow.functions.reports import report_identity
from roadflow.functions.numeric import degrees_from_text, midpoint_speed, round_half_up, speed_from_text
from roadflow.functions.timefns import (as_instant, local_date, local_day_bounds, local_day_of, local_hour,
                                        local_time, parse_stamp, to_local, trunc_seconds)

__all__ = [
    "as_instant", "band_color", "congestion_label", "degrees_from_text", "incident_body", "incident_date",
    "incident_time", "incident_timestamp", "local_date", "local_time", "report_identity", "split_incident_message", "local_day_bounds", "local_day_of", "local_hour", "midpoint_speed",
    "occurred_at", "parse_stamp", "reported_wall_time", "round_half_up", "severity_color", "severity_rank",
    "speed_from_text", "to_local", "traffic_level", "trunc_seconds",
]

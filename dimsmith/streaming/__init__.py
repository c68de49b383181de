"""Continuous maintenance of dimensions as change files land.

* :func:`start_dimension_stream` keeps a Type 1 or Type 2 dimension up to date from
  a folder where manifests of delivered change files land, one per micro-batch by default.
* :func:`start_stage_stream` keeps the latest change per key as streaming state.
"""

from dimsmith.streaming.apply import (
    DimensionSink,
    read_change_stream,
    read_delivery_stream,
    run_dimension_stream,
    start_dimension_stream,
)
from dimsmith.streaming.stage import StageLogSink, read_stage_log, run_stage_stream, start_stage_stream

__all__ = [
    "DimensionSink",
    "StageLogSink",
    "read_change_stream",
    "read_delivery_stream",
    "read_stage_log",
    "run_dimension_stream",
    "run_stage_stream",
    "start_dimension_stream",
    "start_stage_stream",
]

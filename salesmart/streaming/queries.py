"""Query wrappers that run the streaming jobs against a data directory.

Each replays an input table through its job in several micro-batches, with one restart, and
returns the job's final output.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import utc_now
from salesmart.operators.documents import unpivot_extra_columns
from salesmart.operators.partitions import collect_distinct_periods
from salesmart.plans import gold, silver
from salesmart.session import run_concurrently
from salesmart.sources.inputs import (
    read_bronze,
    read_payloads,
    read_silver,
    read_states,
)
from salesmart.sources.warehouse import Table, Warehouse
from salesmart.streaming import snapshots, totals

logger = logging.getLogger(__name__)

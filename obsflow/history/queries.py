"""Snapshot job and history reports that run on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import catalog
from obsflow.operators.layout import cast_decimals_to_double
from obsflow.plans.models import city_stats_model, daily_from_raw
from obsflow.sandbox import create_sandbox
from obsflow.sources.inputs import Inputs
from obsflow.storage.warehouse import Warehouse

"""Predefined queries over a dataset's stored star schema."""

from pyspark.sql import DataFrame, SparkSession
from tillstar.schema import MEASURES
from tillstar.sources.warehouse import Warehouse
from tillstar.star.model import Star

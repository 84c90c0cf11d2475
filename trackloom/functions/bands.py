"""Binning of numeric values into labelled bands."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


def band_label(value: Column, bands: Mapping[str, float]) -> Column:
    """Return the label of the band containing ``value``, given each band's lower bound.

    Each band includes its lower bound and excludes the next band's. Returns null if the value is
    null or below the lowest bound.
    """
    labels_desc = sorted(bands, key=bands.get, reverse=True)
    return coalesce(*(when(value >= bands[label], label) for label in labels_desc))

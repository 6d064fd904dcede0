"""Identify the fleet's camera types by clustering the calibrations in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeward.filesystem import Location
from lakeward.functions.records import CALIBRATION_FIELDS, with_parsed_fields
from lakeward.operators.kmeans import fit_centres, nearest_centre
from lakeward.scratch import materialize
from lakeward.sources.commit_log import CommitLog


def distinct_calibrations(df: DataFrame) -> DataFrame:
    """Return distinct, non-null ``(device, fx, fy, cx, cy)`` rows so high-volume cameras are not overweighted."""
    parsed_df = with_parsed_fields(
        df.select("intrinsics").distinct(), "device", *CALIBRATION_FIELDS
    )
    return materialize(
        parsed_df.select("device", *CALIBRATION_FIELDS).dropna().distinct()
    )


class CameraTypeModel:
    """K-means centroids persisted in ``folder``, numbered by ascending focal length. Earlier fits are retained."""

    def __init__(self, folder: Location):
        self._fits = CommitLog(folder)

    def learn(self, calibrations_df: DataFrame, num_clusters: int = 4) -> None:
        """Fit ``num_clusters`` centroids to the output of :func:`distinct_calibrations` and persist them."""
        self._fits.append(
            self._fits.latest(),
            centres=fit_centres(
                calibrations_df.select(*CALIBRATION_FIELDS), num_clusters
            ),
        )

    def assign(self, calibrations_df: DataFrame) -> DataFrame:
        """Add each calibration's nearest ``cluster`` and the ``distance`` to its centroid."""
        nearest = nearest_centre(CALIBRATION_FIELDS, self._fits.latest()["centres"])
        return calibrations_df.withColumns(
            {"cluster": nearest["cluster"], "distance": nearest["distance"]}
        )

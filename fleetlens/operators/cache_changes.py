"""When a cache volume's read hit rate changed for good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def segment_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the segments of a series begin if their squared distances plus a cost for each cut are least.

    A cut costs ``penalty`` times the variance of all values.  On a tie the
    fewest cuts are taken, then the earliest.  A next cut is given up once the rest of the series is
    cheaper without it, so a long series costs little more than its length.
    """
    n = len(values)
    centred = values - np.round(values.mean())
    sums, squares = np.append(0.0, np.cumsum(centred)), np.append(0.0, np.cumsum(centred**2))
    cut = penalty * max(squares[n] / n - (sums[n] / n) ** 2, 0.0)
    slack = 1e-12 * (squares[n] + 1)
    cost, cuts, follow = np.empty(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n], cuts[n] = -cut, -1
    ends = np.array([n])
    for i in range(n - 1, -1, -1):
        apart = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + cost[ends]
        best = apart.min()
        equal = ends[apart <= best + slack]
        follow[i] = equal[np.lexsort((equal, cuts[equal]))[0]]
        cost[i], cuts[i] = best + cut, cuts[follow[i]] + 1
        ends = np.append(ends[apart <= cost[i] + slack], i)
    starts = [0]
    while follow[starts[-1]] < n:
        starts.append(int(follow[starts[-1]]))
    return starts


def cache_behaviour_changes(interval_rates: DataFrame, penalty: float = 8.5) -> DataFrame:
    """Segments of lasting read hit rates per volume.  Input: ``cache_interval_hit_rates``.

    A volume's series is one array of times and rates.
    Columns: host, volume, segment, from_at, to_at, intervals, mean_pct, change.
    """
    tenths = (F.col("read_hit_pct") * 10).cast("int")
    point = F.struct(F.unix_micros("observed_at").alias("at"), tenths.alias("value"))
    series = interval_rates.where("read_hit_pct is not null").groupBy("host", "volume").agg(F.array_sort(F.collect_list(point)).alias("points"))
    series = series.select("host", "volume", F.col("points.at").alias("at"), F.col("points.value").alias("value"))
    schema = "host string, volume string, segment int, from_at bigint, to_at bigint, intervals bigint, mean_pct double, change double"

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, volume, at, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
                times, values = at.values.to_numpy(), value.values.to_numpy()
                starts, before = segment_starts(values.astype(float), penalty), None
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(values)])):
                    mean = int(values[a:b].sum(dtype=np.int64)) / (10 * (b - a))
                    rows.append((host, volume, k + 1, int(times[a]), int(times[b - 1]), b - a, mean, None if before is None else mean - before))
                    before = mean
            columns = list(zip(*rows)) or [[]] * 8
            types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [x.split()[0] for x in schema.split(", ")])

    return series.mapInArrow(segments, schema).withColumns({c: F.timestamp_micros(c) for c in ("from_at", "to_at")})

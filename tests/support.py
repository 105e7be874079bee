"""Helpers for building small test tables and comparing results."""

import io
import itertools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from starshelf import files
from starshelf.sources import schemas
from tests import brute_force

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.starshelf.vectorBroadcastBytes": "0",
}


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the given tables to a data directory as Parquet; all other tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def append_table_file(folder: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Add a part file to a table directory atomically, as streaming file sources require."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_text(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table_name in schemas.TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]

    return sorted(rows, key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted by all non-floating-point columns with nulls last."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _sort_rows(_to_tuples(run_duckdb_query(sql, data_dir)))


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-9)
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted


def assert_rows_equal(df: DataFrame, wanted: Sequence[tuple]) -> None:
    """Assert that a DataFrame has exactly the expected rows, in any order and within floating-point tolerance."""
    actual = collect_rows(df)
    for actual_row, expected_row in zip(actual, _sort_rows(list(wanted))):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(wanted), f"{len(actual)} rows instead of {len(wanted)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_duckdb_query(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert (
        df.schema.simpleString() == expected_schema
    ), f"{df.schema.simpleString()} != {expected_schema}"
    assert_rows_equal(df, _to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    explain_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as plan:
        df.explain()
    return plan.getvalue()


def load_saved_vectors(
    data_dir: str,
) -> tuple[dict[str, list[float]], dict[int, list[float]]]:
    """Return the user and item factor vectors of the model saved in a data directory."""
    user_rows = collect_sql_rows("SELECT user_no, features FROM user_factors", data_dir)
    return dict(user_rows), dict(
        collect_sql_rows("SELECT item_id, features FROM item_factors", data_dir)
    )


def assert_user_vectors_optimal(
    ratings: Sequence[tuple], user_vectors: Mapping, item_vectors: Mapping
) -> None:
    """Assert that every user vector matches the ridge regression solution for the given item vectors."""
    expected = brute_force.solve_ridge_vectors(ratings, item_vectors)
    assert user_vectors.keys() == expected.keys()
    assert all(
        user_vectors[user] == pytest.approx(features, abs=1e-4)
        for user, (_, features) in expected.items()
    )


def pad_vector(*leading_values: float) -> list[float]:
    """Build a factor vector by zero-padding the given values to length 10."""
    return [*map(float, leading_values), *[0.0] * (10 - len(leading_values))]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, action: Callable
) -> Iterator[dict[Callable, Future]]:
    """Run ``action`` concurrently on the ``job`` of each selected test in a module; one small job leaves most cores idle."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(action, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    folder: str, after_successes: int = 0, completed: bool = False
) -> Iterator[None]:
    """Crash a job after it writes a version of ``folder``, just before or after the version is marked complete."""
    original_create_text = files.create_text
    attempts = itertools.count()

    def create_or_crash(spark: SparkSession, path: str, text: str) -> None:
        should_crash = f"/{folder}/v0" in path and next(attempts) == after_successes
        if completed or not should_crash:
            original_create_text(spark, path, text)
        if should_crash:
            raise SimulatedCrash(f"stopped at {path}")

    with mock.patch.object(files, "create_text", create_or_crash), pytest.raises(
        Exception, match="stopped at"
    ):
        yield


def read_text_lines(folder: str) -> list[str]:
    """Read the lines of all Spark part files under a directory, in path order."""
    part_files = sorted(Path(folder).rglob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text("utf-8", newline="").split("\n")[:-1]
    ]

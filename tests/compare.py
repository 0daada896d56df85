"""Order-insensitive comparison of result sets, done in DuckDB, with doubles
rounded to 6 decimals."""

from __future__ import annotations

import duckdb

RAW_TABLES = ["customers", "accounts", "transactions", "products", "locations", "dates"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(
            f"CREATE VIEW src_{t} AS SELECT * FROM read_parquet('{source_dir}/src_{t}.parquet')"
        )
    return con


def _columns(con, rel_name: str) -> list[tuple[str, bool, str]]:
    """(name, is_float, normalised expression) per column."""
    out = []
    for name, dtype, *_ in con.execute(f"DESCRIBE {rel_name}").fetchall():
        q = f'"{name}"'
        t = dtype.upper()
        if t.startswith(("DOUBLE", "FLOAT")):
            out.append((name, True, f"CAST({q} AS DOUBLE)"))
        elif t.startswith(("DECIMAL", "HUGEINT", "BIGINT", "INTEGER")):
            out.append((name, False, f"CAST({q} AS DECIMAL(38,6))"))
        elif t.startswith("TIMESTAMP"):
            out.append((name, False, f"CAST(timezone('UTC', CAST({q} AS TIMESTAMPTZ)) AS TIMESTAMP)"))
        else:
            out.append((name, False, q))
    return out


def assert_same_as_sql(con, spark_df, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows; doubles agree to a
    relative tolerance of 1e-9 (absolute 1e-9 near zero)."""
    got = spark_df.toArrow()
    con.register("got_raw", got)
    con.execute(f"CREATE OR REPLACE TEMP TABLE want_raw AS {sql}")
    want_cols = [d[0] for d in con.execute("SELECT * FROM want_raw LIMIT 0").description]
    assert spark_df.columns == want_cols, f"{spark_df.columns} != {want_cols}"
    n_got = con.execute("SELECT count(*) FROM got_raw").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want_raw").fetchall()[0][0]
    assert n_got == n_want, f"row count {n_got} != {n_want}"
    gcols, wcols = _columns(con, "got_raw"), _columns(con, "want_raw")
    floats = [i for i, c in enumerate(wcols) if c[1] or gcols[i][1]]
    exact = [i for i in range(len(wcols)) if i not in floats]
    def expr(cols, i):
        return f'CAST("{cols[i][0]}" AS DOUBLE)' if i in floats else cols[i][2]

    def side(cols, rel):
        sel = [f"{expr(cols, i)} AS c{i}" for i in range(len(cols))]
        part = ", ".join(f"c{i}" for i in exact) or "1"
        order = ", ".join(f"c{i} NULLS FIRST" for i in floats) or "1"
        return (f"SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS _rn "
                f"FROM (SELECT {', '.join(sel)} FROM {rel})")
    on = " AND ".join([f"g.c{i} IS NOT DISTINCT FROM w.c{i}" for i in exact] + ["g._rn = w._rn"])
    close = " AND ".join(
        f"((g.c{i} IS NULL AND w.c{i} IS NULL) OR abs(g.c{i} - w.c{i}) <= "
        f"1e-9 * greatest(1.0, abs(w.c{i})))" for i in floats) or "TRUE"
    bad = con.execute(
        f"SELECT g.*, w.* FROM ({side(gcols, 'got_raw')}) g FULL JOIN ({side(wcols, 'want_raw')}) w "
        f"ON {on} WHERE g._rn IS NULL OR w._rn IS NULL OR NOT ({close}) LIMIT 3").fetchall()
    assert not bad, f"rows differ (got | want): {bad}"

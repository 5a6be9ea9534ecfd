"""Reference SQL for the reports, written for DuckDB over the raw export tables.

Each constant restates one report independently of the Spark code: the same
cleaning rules and aggregates, expressed as plain SQL over views named after
the export tables (``user_export``, ``cash_export``, ``trade_export``). The
tests run both and compare the results. Money is summed as
``DECIMAL(24,6)`` on both sides, so the doubles agree bit for bit.
"""

from __future__ import annotations

from brokerlake.functions.parsing import (
    DIGITS,
    INTEGER_TEXT,
    NAIVE_TIMESTAMP_TEXT,
    NULL_TOKENS,
    PLAIN_DECIMAL,
    UTC_TIMESTAMP_TEXT,
)
from brokerlake.schemas import DEPOSIT_COLUMNS, TRADE_COLUMNS, TRADE_DOLLAR_COLUMNS, USER_COLUMNS

AS_OF = "TIMESTAMP '2025-06-01 00:00:00'"
PERIOD = "BETWEEN TIMESTAMP '2025-03-26 00:00:00' AND TIMESTAMP '2025-05-26 00:00:00'"


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _tokens(c: str) -> str:
    return f"CASE WHEN {c} NOT IN ({', '.join(_lit(t) for t in NULL_TOKENS)}) THEN {c} END"


def _decimal(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_lit(PLAIN_DECIMAL[1:-2])}) THEN TRY_CAST({c} AS DOUBLE) END"


def _dollar(c: str) -> str:
    return _decimal(f"replace({c}, '$', '')")


def _long(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_lit(DIGITS[1:-2])}) THEN TRY_CAST({c} AS BIGINT) END"


def _integer_id(c: str) -> str:
    pattern = INTEGER_TEXT[1:-2]
    return (
        f"CASE WHEN regexp_full_match({c}, {_lit(pattern)}) "
        f"THEN TRY_CAST(regexp_extract({c}, {_lit('^' + pattern + '$')}, 1) AS BIGINT) END"
    )


def _wall(c: str) -> str:
    micros = f"CAST(rpad(substr(regexp_extract({c}, '^.{{19}}\\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT)"
    return (
        f"(try_strptime(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8), '%Y-%m-%d %H:%M:%S') "
        f"+ to_microseconds({micros}))"
    )


def _utc(c: str) -> str:
    zone = f"regexp_extract({c}, '([+-])([0-9]{{2}}):([0-9]{{2}})$', 0)"
    minutes = (
        f"(CASE WHEN {zone} = '' THEN 0 ELSE (CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS BIGINT) * 60 + CAST(substr({zone}, 5, 2) AS BIGINT)) END)"
    )
    return (
        f"CASE WHEN regexp_full_match({c}, {_lit(UTC_TIMESTAMP_TEXT[1:-2])}) "
        f"THEN {_wall(c)} - to_minutes({minutes}) END"
    )


def _naive(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_lit(NAIVE_TIMESTAMP_TEXT[1:-2])}) THEN {_wall(c)} END"


def _fact_select(columns, rules) -> str:
    parts = []
    for name, _ in columns:
        c = f"_t.{name}"
        parts.append(f"{rules.get(name, lambda x: x)(c)} AS {name}")
    return ", ".join(parts)


def _token_select(columns) -> str:
    return ", ".join(f"{_tokens(name)} AS {name}" for name, _ in columns)


_DEPOSIT_RULES = {
    "transaction_id": _long,
    "user_id": _long,
    "aff_id": _integer_id,
    "transaction_amount": _dollar,
    "transaction_created": _utc,
    "transaction_updated": _utc,
    "registration_date": _utc,
}
_TRADE_RULES = {
    "position_id": _long,
    "user_id": _long,
    "aff_id": _integer_id,
    **{c: _dollar for c in TRADE_DOLLAR_COLUMNS},
    "leverage": _decimal,
    "commission": _decimal,
    "position_created": _utc,
    "position_closed": _utc,
}

CLEAN_DEPOSITS_CTE = (
    f"clean_deposits AS (SELECT {_fact_select(DEPOSIT_COLUMNS, _DEPOSIT_RULES)} FROM "
    f"(SELECT {_token_select(DEPOSIT_COLUMNS)} FROM (SELECT DISTINCT * FROM cash_export)) AS _t)"
)
CLEAN_TRADES_CTE = (
    f"clean_trades AS (SELECT {_fact_select(TRADE_COLUMNS, _TRADE_RULES)} FROM "
    f"(SELECT {_token_select(TRADE_COLUMNS)} FROM (SELECT DISTINCT * FROM trade_export)) AS _t)"
)
_USER_SELECT = ", ".join(
    "id AS user_id" if name == "user_id"
    else f"{_naive('registered')} AS registered" if name == "registered"
    else name
    for name, _ in USER_COLUMNS
)
CLEAN_USERS_CTE = f"clean_users AS (SELECT {_USER_SELECT} FROM user_export)"
LATEST_USERS_CTE = (
    "latest_users AS (SELECT * FROM clean_users "
    "QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC) = 1)"
)

_ALL = ",\n".join([CLEAN_DEPOSITS_CTE, CLEAN_TRADES_CTE, CLEAN_USERS_CTE, LATEST_USERS_CTE])


def _with(body: str) -> str:
    return f"WITH {_ALL}\n{body}"


def _money(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(24,6))) AS DOUBLE)"


_DEP = "lower(transaction_type) = 'deposit'"
_WD = "lower(transaction_type) = 'withdrawal'"
_NET = f"coalesce({_money(f'CASE WHEN {_DEP} THEN transaction_amount WHEN {_WD} THEN -transaction_amount END')}, 0.0)"
_CASH_MEASURES = (
    f"count(*) FILTER (WHERE {_DEP}) AS deposit_count, "
    f"{_money(f'CASE WHEN {_DEP} THEN transaction_amount ELSE 0 END')} AS deposit_total, "
    f"count(*) FILTER (WHERE {_WD}) AS withdrawal_count, "
    f"{_money(f'CASE WHEN {_WD} THEN transaction_amount ELSE 0 END')} AS withdrawal_total"
)

CLEAN_DEPOSITS_SQL = _with("SELECT * FROM clean_deposits")
CLEAN_TRADES_SQL = _with("SELECT * FROM clean_trades")
CLEAN_USERS_SQL = _with("SELECT * FROM clean_users")
LATEST_USERS_SQL = _with("SELECT * FROM latest_users")

HOUSE_PNL_BY_USER_SQL = _with(
    f"SELECT user_id, 0.0 - {_money('gross_pnl')} AS pnl FROM clean_trades "
    f"WHERE position_created {PERIOD} GROUP BY user_id"
)
CASHFLOW_BY_USER_SQL = _with(
    f"SELECT user_id, {_CASH_MEASURES} FROM clean_deposits WHERE transaction_created {PERIOD} GROUP BY user_id"
)
TOP_DEPOSITORS_SQL = _with(
    f"""SELECT u.user_id, u.aff, u.registered, u.email, c.deposit_count, c.deposit_total,
       c.withdrawal_count, c.withdrawal_total, p.pnl
FROM latest_users u
JOIN (SELECT user_id, {_CASH_MEASURES} FROM clean_deposits WHERE transaction_created {PERIOD} GROUP BY user_id) c
  ON u.user_id = c.user_id
JOIN (SELECT user_id, 0.0 - {_money('gross_pnl')} AS pnl FROM clean_trades
      WHERE position_created {PERIOD} GROUP BY user_id) p ON u.user_id = p.user_id
ORDER BY c.deposit_total ASC NULLS FIRST, u.user_id"""
)
TRADE_ACTIVITY_BY_USER_SQL = _with(
    f"SELECT user_id, max(position_created) AS last_trade, count(*) AS trade_count, "
    f"{_money('net_pnl_real')} AS net_pnl FROM clean_trades WHERE position_created <= {AS_OF} GROUP BY user_id"
)
DEPOSIT_COUNT_BY_USER_SQL = _with(
    f"SELECT user_id, count(*) FILTER (WHERE {_DEP}) AS deposit_count FROM clean_deposits "
    f"WHERE transaction_created <= {AS_OF} GROUP BY user_id"
)
USERS_WITHOUT_DEPOSITS_SQL = _with(
    f"SELECT user_id, registered FROM latest_users WHERE user_id NOT IN "
    f"(SELECT user_id FROM clean_deposits WHERE {_DEP} AND transaction_created <= {AS_OF} AND user_id IS NOT NULL)"
)
_FEATURES = f"""features AS (
  SELECT u.user_id, u.registered, u.training_balance,
         coalesce(d.deposit_count, 0) AS deposit_count, coalesce(t.trade_count, 0) AS trade_count,
         t.last_trade, t.net_pnl
  FROM latest_users u
  LEFT JOIN (SELECT user_id, count(*) FILTER (WHERE {_DEP}) AS deposit_count FROM clean_deposits
             WHERE transaction_created <= {AS_OF} GROUP BY user_id) d ON u.user_id = d.user_id
  LEFT JOIN (SELECT user_id, max(position_created) AS last_trade, count(*) AS trade_count,
                    {_money('net_pnl_real')} AS net_pnl
             FROM clean_trades WHERE position_created <= {AS_OF} GROUP BY user_id) t ON u.user_id = t.user_id
  WHERE u.registered IS NULL OR u.registered <= {AS_OF})"""
USER_FEATURES_SQL = f"WITH {_ALL},\n{_FEATURES}\nSELECT * FROM features"


def _segment_sql(where: str, columns: str) -> str:
    return f"WITH {_ALL},\n{_FEATURES}\nSELECT {columns} FROM features WHERE {where}"


def _trading(days: int, sign: str) -> str:
    return (
        f"last_trade >= {AS_OF} - INTERVAL {days} DAY AND deposit_count > 1 AND net_pnl {sign} 0"
    )


_TRADING_COLS = "user_id, last_trade, deposit_count, net_pnl"
_NEW = f"registered BETWEEN {AS_OF} - INTERVAL 48 HOUR AND {AS_OF}"
_DEMO = f"registered BETWEEN {AS_OF} - INTERVAL 6 DAY AND {AS_OF} AND deposit_count = 0"

WINNERS_7D_SQL = _segment_sql(_trading(7, ">"), _TRADING_COLS)
WINNERS_15D_SQL = _segment_sql(_trading(15, ">"), _TRADING_COLS)
WINNERS_30D_SQL = _segment_sql(_trading(30, ">"), _TRADING_COLS)
LOSERS_7D_SQL = _segment_sql(_trading(7, "<"), _TRADING_COLS)
LOSERS_15D_SQL = _segment_sql(_trading(15, "<"), _TRADING_COLS)
LOSERS_30D_SQL = _segment_sql(_trading(30, "<"), _TRADING_COLS)
NEW_USERS_SQL = _segment_sql(_NEW, "user_id, registered")
NEW_DEMO_WINNERS_SQL = _segment_sql(f"{_DEMO} AND training_balance > 10000", "user_id, registered, training_balance")
NEW_DEMO_LOSERS_SQL = _segment_sql(f"{_DEMO} AND training_balance < 10000", "user_id, registered, training_balance")

_SEGMENT_RULES = [
    ("winners", "winners_7d", _trading(7, ">")),
    ("winners", "winners_15d", _trading(15, ">")),
    ("winners", "winners_30d", _trading(30, ">")),
    ("losers", "losers_7d", _trading(7, "<")),
    ("losers", "losers_15d", _trading(15, "<")),
    ("losers", "losers_30d", _trading(30, "<")),
    ("new", "new_users", _NEW),
    ("new", "new_demo_winners", f"{_DEMO} AND training_balance > 10000"),
    ("new", "new_demo_losers", f"{_DEMO} AND training_balance < 10000"),
]
SEGMENT_TABLES_SQL = f"WITH {_ALL},\n{_FEATURES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS segment_table, '{s}' AS segment, user_id FROM features WHERE {w}"
    for t, s, w in _SEGMENT_RULES
)

TABLE_ROW_COUNTS_SQL = _with(
    "SELECT table_name, row_count FROM ("
    "SELECT 0 AS o, 'users' AS table_name, count(*) AS row_count FROM clean_users UNION ALL "
    "SELECT 1, 'deposits', count(*) FROM clean_deposits UNION ALL "
    "SELECT 2, 'trades', count(*) FROM clean_trades) ORDER BY o"
)
KNOWN_USER_TRADES_SQL = _with(
    "SELECT * FROM clean_trades WHERE user_id IN (SELECT user_id FROM latest_users)"
)
USERS_REGISTERED_BETWEEN_SQL = _with(
    "SELECT * FROM latest_users WHERE CAST(registered AS DATE) BETWEEN DATE '2024-08-01' AND DATE '2025-05-31' "
    "ORDER BY registered DESC, user_id"
)
COUNTRY_CASHFLOW_SQL = _with(
    f"""SELECT country_name, dt, wt, net, depositors FROM (
  SELECT country_name,
         coalesce({_money(f'CASE WHEN {_DEP} THEN transaction_amount END')}, 0.0) AS dt,
         coalesce({_money(f'CASE WHEN {_WD} THEN transaction_amount END')}, 0.0) AS wt, {_NET} AS net,
         count(DISTINCT CASE WHEN {_DEP} THEN user_id END) AS depositors
  FROM clean_deposits WHERE lower(transaction_type) IN ('deposit', 'withdrawal') GROUP BY country_name)"""
).replace("SELECT country_name, dt, wt,", "SELECT country_name, dt AS deposit_total, wt AS withdrawal_total,")
PAYMENT_METHOD_MIX_SQL = _with(
    f"""SELECT strftime(transaction_created, '%Y-%m') AS month, payment_method, lower(transaction_type) AS kind,
       count(*) AS transactions, count(DISTINCT user_id) AS users,
       coalesce({_money('transaction_amount')}, 0.0) AS amount
FROM clean_deposits
WHERE transaction_created IS NOT NULL AND lower(transaction_type) IN ('deposit', 'withdrawal')
GROUP BY 1, 2, 3"""
)
ASSET_PNL_BY_MONTH_SQL = _with(
    f"""SELECT strftime(position_created, '%Y-%m') AS month, asset, count(*) AS positions,
       count(DISTINCT user_id) AS traders, 0.0 - coalesce({_money('gross_pnl')}, 0.0) AS house_pnl,
       coalesce({_money('total_volume')}, 0.0) AS volume
FROM clean_trades WHERE position_created IS NOT NULL GROUP BY 1, 2"""
)
FIRST_DEPOSITS_BY_MONTH_SQL = _with(
    f"""SELECT strftime(first_deposit + INTERVAL 3 HOUR, '%Y-%m') AS month, count(*) AS ftd_users,
       coalesce({_money('first_amount')}, 0.0) AS ftd_amount
FROM (SELECT user_id, min(transaction_created) AS first_deposit,
             arg_min_null(transaction_amount, (transaction_created, transaction_id, coalesce(transaction_amount, 'inf'::DOUBLE))) AS first_amount
      FROM clean_deposits WHERE {_DEP} AND transaction_created IS NOT NULL GROUP BY user_id)
GROUP BY 1"""
)
MONTHLY_CASHFLOW_SQL = _with(
    f"""SELECT m.month, coalesce(deposit_count, 0) AS deposit_count, coalesce(deposit_total, 0.0) AS deposit_total,
       coalesce(withdrawal_count, 0) AS withdrawal_count, coalesce(withdrawal_total, 0.0) AS withdrawal_total,
       coalesce(net, 0.0) AS net, coalesce(depositors, 0) AS depositors
FROM (SELECT strftime(d, '%Y-%m') AS month FROM range(DATE '2024-08-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(d)) m
LEFT JOIN (
  SELECT strftime(transaction_created + INTERVAL 3 HOUR, '%Y-%m') AS month, {_CASH_MEASURES}, {_NET} AS net,
         count(DISTINCT CASE WHEN {_DEP} THEN user_id END) AS depositors
  FROM clean_deposits
  WHERE transaction_created + INTERVAL 3 HOUR >= TIMESTAMP '2024-08-01'
    AND transaction_created + INTERVAL 3 HOUR < TIMESTAMP '2025-06-01'
  GROUP BY 1) c ON m.month = c.month"""
)
DEPOSIT_WINDOWS_SQL = _with(
    f"""SELECT w.window_start, w.window_end, coalesce(deposit_count, 0) AS deposit_count,
       coalesce(deposit_total, 0.0) AS deposit_total, coalesce(withdrawal_count, 0) AS withdrawal_count,
       coalesce(withdrawal_total, 0.0) AS withdrawal_total
FROM (SELECT CAST(d AS DATE) AS window_start, least(CAST(d AS DATE) + 4, DATE '2025-05-31') AS window_end
      FROM range(DATE '2024-08-01', DATE '2025-06-01', INTERVAL 5 DAY) t(d)) w
LEFT JOIN (
  SELECT DATE '2024-08-01' + CAST(floor((CAST(transaction_created AS DATE) - DATE '2024-08-01') / 5) * 5 AS INTEGER)
           AS window_start, {_CASH_MEASURES}
  FROM clean_deposits
  WHERE CAST(transaction_created AS DATE) BETWEEN DATE '2024-08-01' AND DATE '2025-05-31'
  GROUP BY 1) c ON w.window_start = c.window_start"""
)
TOP_TRADERS_BY_VOLUME_SQL = _with(
    f"""SELECT row_number() OVER (ORDER BY volume DESC, user_id) AS rank, user_id, volume, positions FROM (
  SELECT user_id, coalesce({_money('total_volume')}, 0.0) AS volume, count(*) AS positions
  FROM clean_trades WHERE position_created {PERIOD} GROUP BY user_id)
ORDER BY volume DESC, user_id LIMIT 100"""
)
NET_DEPOSIT_RANKING_SQL = _with(
    f"""SELECT user_id, net_deposit, rank() OVER (ORDER BY net_deposit DESC) AS rank,
       cume_dist() OVER (ORDER BY net_deposit) AS percentile
FROM (SELECT u.user_id, {_NET} AS net_deposit
      FROM latest_users u LEFT JOIN clean_deposits d ON u.user_id = d.user_id GROUP BY u.user_id)"""
)
USER_BALANCE_RECONCILIATION_SQL = _with(
    f"""SELECT u.user_id, u.deposits AS exported_deposits, coalesce(c.cd, 0.0) AS computed_deposits,
       u.withdrawals AS exported_withdrawals, coalesce(c.cw, 0.0) AS computed_withdrawals,
       u.deposits_count AS exported_deposit_count, coalesce(c.cn, 0) AS computed_deposit_count,
       u.deposits - coalesce(c.cd, 0.0) AS deposit_gap
FROM latest_users u LEFT JOIN (
  SELECT user_id, coalesce({_money(f'CASE WHEN {_DEP} THEN transaction_amount END')}, 0.0) AS cd,
         coalesce({_money(f'CASE WHEN {_WD} THEN transaction_amount END')}, 0.0) AS cw,
         count(*) FILTER (WHERE {_DEP}) AS cn
  FROM clean_deposits GROUP BY user_id) c ON u.user_id = c.user_id"""
)
POSITION_DURATION_STATS_SQL = _with(
    """SELECT instrument_type, count(*) AS positions, CAST(min(d) AS DOUBLE) AS min_seconds,
       CAST(max(d) AS DOUBLE) AS max_seconds, CAST(sum(d) AS DOUBLE) / count(*) AS mean_seconds,
       CAST(quantile_disc(d, 0.5) AS DOUBLE) AS median_seconds
FROM (SELECT instrument_type,
             CAST((epoch_us(position_closed) - epoch_us(position_created)) / 1000000 AS DECIMAL(24,6)) AS d
      FROM clean_trades
      WHERE position_created IS NOT NULL AND position_closed IS NOT NULL AND position_closed >= position_created)
GROUP BY instrument_type"""
)
OPEN_POSITIONS_SQL = _with(
    f"""SELECT position_id, r.user_id AS user_id, r.asset AS asset, r.position_created AS opened,
       r.total_investment AS total_investment FROM (
  SELECT position_id, bool_or(position_created <= {AS_OF}) AS o, bool_or(position_closed <= {AS_OF}) AS c,
         arg_max({{'user_id': user_id, 'asset': asset, 'position_created': position_created,
                   'total_investment': total_investment}},
                 CASE WHEN position_created IS NOT NULL
                      THEN (position_created, coalesce(user_id, -1), coalesce(asset, ''),
                            coalesce(total_investment, '-inf'::DOUBLE)) END) AS r
  FROM clean_trades GROUP BY position_id)
WHERE o AND NOT coalesce(c, false)"""
)
FIRST_TRADE_AFTER_DEPOSIT_SQL = _with(
    f"""SELECT f.user_id, f.first_deposit, min(t.position_created) AS first_trade,
       (epoch_us(min(t.position_created)) - epoch_us(f.first_deposit)) / 3600000000.0 AS hours_to_trade
FROM (SELECT user_id, min(transaction_created) AS first_deposit FROM clean_deposits
      WHERE {_DEP} AND transaction_created IS NOT NULL GROUP BY user_id) f
LEFT JOIN clean_trades t ON t.user_id = f.user_id AND t.position_created >= f.first_deposit
GROUP BY f.user_id, f.first_deposit"""
)

CHECK_CONSTRAINTS_SQL = _with(
    """SELECT 'users' AS table_name, 'primary_key' AS constraint_name, CAST(user_id AS VARCHAR) AS key_value,
       count(*) AS row_count FROM clean_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'deposits', 'primary_key', CAST(transaction_id AS VARCHAR), count(*) FROM clean_deposits
  WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL SELECT 'trades', 'primary_key', CAST(position_id AS VARCHAR), count(*) FROM clean_trades
  WHERE position_id IS NOT NULL GROUP BY position_id HAVING count(*) > 1
UNION ALL SELECT 'users', 'unique_email', lower(email), count(*) FROM clean_users
  WHERE email IS NOT NULL GROUP BY lower(email) HAVING count(DISTINCT user_id) > 1
UNION ALL SELECT * FROM (
  SELECT 'users', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) AS n FROM clean_users
  UNION ALL SELECT 'deposits', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM clean_deposits
  UNION ALL SELECT 'deposits', 'not_null', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM clean_deposits
  UNION ALL SELECT 'trades', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM clean_trades
  UNION ALL SELECT 'trades', 'not_null', 'position_id', count(*) FILTER (WHERE position_id IS NULL) FROM clean_trades
) WHERE n > 0"""
)


def _duplicates(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, sum(r)::BIGINT AS row_count, sum(v)::BIGINT AS distinct_rows,
       count(*) AS distinct_keys, count(*) FILTER (WHERE v > 1) AS keys_with_variants
FROM (SELECT CAST({key} AS VARCHAR) AS k, sum(n) AS r, count(*) AS v
      FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY 1)"""


EXPORT_DUPLICATES_SQL = "\nUNION ALL\n".join(
    [
        _duplicates("user_export", "id"),
        _duplicates("cash_export", "transaction_id"),
        _duplicates("trade_export", "position_id"),
    ]
)

ORPHAN_FACTS_SQL = _with(
    """SELECT 'deposits' AS table_name, user_id, count(*) AS row_count, min(transaction_created) AS first_seen
FROM clean_deposits WHERE user_id NOT IN (SELECT user_id FROM latest_users) OR user_id IS NULL GROUP BY user_id
UNION ALL
SELECT 'trades', user_id, count(*), min(position_created) FROM clean_trades
WHERE user_id NOT IN (SELECT user_id FROM latest_users) OR user_id IS NULL GROUP BY user_id"""
)

USER_VERSION_HISTORY_SQL = _with(
    """SELECT user_id, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY user_id ORDER BY exported_at) AS valid_to,
       lead(exported_at) OVER (PARTITION BY user_id ORDER BY exported_at) IS NULL AS is_current,
       email, balance, training_balance, deposits_count
FROM (SELECT DISTINCT * FROM clean_users)"""
)

_REPORT_DAYS = "{c} >= TIMESTAMP '2025-03-26 00:00:00' AND {c} < TIMESTAMP '2025-05-27 00:00:00'"
FILTER_DEPOSITS_REPORT_SQL = _with(f"SELECT * FROM clean_deposits WHERE {_REPORT_DAYS.format(c='transaction_created')}")
FILTER_TRADES_REPORT_SQL = _with(f"SELECT * FROM clean_trades WHERE {_REPORT_DAYS.format(c='position_created')}")

COHORT_DEPOSIT_RETENTION_SQL = _with(
    f""", cohorts AS (SELECT user_id, registered, date_trunc('month', registered) AS cs
                  FROM latest_users WHERE registered IS NOT NULL),
sizes AS (SELECT cs, count(*) AS cohort_size FROM cohorts GROUP BY cs),
lastm AS (SELECT date_trunc('month', max(transaction_created)) AS lm FROM clean_deposits
          WHERE {_DEP} AND transaction_created IS NOT NULL),
grid AS (SELECT cs, cohort_size, unnest(range(0, datediff('month', cs, lm) + 1)) AS month_offset FROM sizes, lastm),
active AS (SELECT c.cs, datediff('month', c.cs, date_trunc('month', d.transaction_created)) AS month_offset,
                  count(DISTINCT d.user_id) AS depositors
           FROM clean_deposits d JOIN cohorts c ON d.user_id = c.user_id
           WHERE {_DEP.replace('transaction_type', 'd.transaction_type')} AND d.transaction_created IS NOT NULL
             AND d.transaction_created >= c.registered
           GROUP BY 1, 2)
SELECT strftime(g.cs, '%Y-%m') AS cohort, CAST(g.month_offset AS INTEGER) AS month_offset, g.cohort_size,
       coalesce(a.depositors, 0) AS depositors
FROM grid g LEFT JOIN active a ON g.cs = a.cs AND g.month_offset = a.month_offset"""
).replace("\n, cohorts AS", ",\ncohorts AS")

# Positions, statements and people ---------------------------------------------------

LATEST_POSITIONS_CTE = (
    f"latest_positions AS (SELECT * EXCLUDE (unique_id) FROM (SELECT _t.unique_id, {_fact_select(TRADE_COLUMNS, _TRADE_RULES)} FROM "
    f"(SELECT unique_id, {_token_select(TRADE_COLUMNS)} FROM trade_export) AS _t) WHERE position_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY coalesce(lower(state) = 'closed', false) DESC, "
    "position_closed DESC NULLS LAST, unique_id DESC) = 1)"
)

LATEST_POSITIONS_SQL = f"WITH {LATEST_POSITIONS_CTE} SELECT * FROM latest_positions"

# Counts the open positions at every moment at which an exposure can peak: each opening and each midnight.
EXPOSURE_PEAKS_SQL = f"""
WITH {LATEST_POSITIONS_CTE},
held AS (
    SELECT coalesce(asset, '<none>') AS asset, position_created AS opened, position_closed AS closed,
           CAST(coalesce(total_investment, 0) AS DECIMAL(24,6)) AS invested
    FROM latest_positions WHERE position_created IS NOT NULL AND (position_closed IS NULL OR position_closed > position_created)
),
moments AS (
    SELECT asset, opened AS moment FROM held
    UNION SELECT asset, CAST(day AS TIMESTAMP) FROM (SELECT DISTINCT asset FROM held),
          generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-05-31', INTERVAL 1 DAY) AS days(day)
),
sums AS (
    SELECT m.asset, m.moment, sum(h.invested) AS exposure, count(*) AS positions
    FROM moments m JOIN held h ON h.asset = m.asset AND h.opened <= m.moment AND (h.closed IS NULL OR h.closed > m.moment)
    WHERE m.moment >= TIMESTAMP '2024-08-01' AND m.moment < TIMESTAMP '2025-06-01'
    GROUP BY ALL
)
SELECT CAST(moment AS DATE) AS day, nullif(asset, '<none>') AS asset, CAST(exposure AS DOUBLE) AS peak_exposure, moment AS peak_at, positions
FROM sums QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE), sums.asset ORDER BY exposure DESC, moment) = 1
"""

ACCOUNT_STATEMENT_SQL = f"""
WITH {CLEAN_DEPOSITS_CTE}, {LATEST_POSITIONS_CTE},
entries AS (
    SELECT user_id, CAST(transaction_created AS DATE) AS day, lower(transaction_type) AS kind, transaction_amount AS amount
    FROM (SELECT DISTINCT * FROM clean_deposits) WHERE lower(transaction_type) IN ('deposit', 'withdrawal')
    UNION ALL SELECT user_id, CAST(position_closed AS DATE), 'result', net_pnl_real FROM latest_positions
),
daily AS (
    SELECT user_id, day,
           coalesce(sum(CAST(amount AS DECIMAL(24,6))) FILTER (kind = 'deposit'), 0) AS deposits,
           coalesce(sum(CAST(amount AS DECIMAL(24,6))) FILTER (kind = 'withdrawal'), 0) AS withdrawals,
           coalesce(sum(CAST(amount AS DECIMAL(24,6))) FILTER (kind = 'result'), 0) AS trading_result
    FROM entries WHERE day IS NOT NULL GROUP BY user_id, day
)
SELECT user_id, day, CAST(deposits AS DOUBLE) AS deposits, CAST(withdrawals AS DOUBLE) AS withdrawals,
       CAST(trading_result AS DOUBLE) AS trading_result,
       CAST(sum(deposits - withdrawals + trading_result) OVER (PARTITION BY user_id ORDER BY day) AS DOUBLE) AS running_balance
FROM daily
"""

DEPOSIT_METHOD_FIRST_USE_SQL = f"""
WITH {CLEAN_DEPOSITS_CTE},
paid AS (SELECT * FROM clean_deposits WHERE lower(transaction_type) = 'deposit' AND transaction_created IS NOT NULL),
firsts AS (
    SELECT user_id, transaction_created AS first_deposit, payment_method AS first_method FROM paid
    QUALIFY row_number() OVER (PARTITION BY user_id
                               ORDER BY transaction_created, transaction_id NULLS LAST, payment_method NULLS LAST) = 1
)
SELECT f.user_id, f.first_deposit, f.first_method, min(p.transaction_created) IS NOT NULL AS changed_later,
       min(p.transaction_created) AS changed_at
FROM firsts f LEFT JOIN paid p ON p.user_id IS NOT DISTINCT FROM f.user_id AND p.payment_method IS DISTINCT FROM f.first_method
GROUP BY ALL
"""

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE identifiers AS (
    SELECT id, 'email' AS kind, lower(trim(email)) AS value FROM user_export
    UNION SELECT id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM user_export
    UNION SELECT id, 'android', lower(android_advertising_id) FROM user_export WHERE regexp_matches(lower(android_advertising_id), '[1-9a-z]')
    UNION SELECT id, 'ios', lower(idfa) FROM user_export WHERE regexp_matches(lower(idfa), '[1-9a-z]')
),
links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM identifiers a JOIN identifiers b ON a.kind = b.kind AND a.value = b.value AND a.value <> ''
),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT a AS user_id, min(b) AS group_id, count(*) AS accounts FROM reach GROUP BY a HAVING count(*) > 1
"""

AFFILIATE_MONTH_ROLLUP_SQL = f"""
WITH {_ALL},
people AS (SELECT user_id, aff AS affiliate, registered FROM latest_users WHERE aff IS NOT NULL),
paid AS (
    SELECT affiliate, strftime(transaction_created + INTERVAL 3 HOUR, '%Y-%m') AS month, lower(transaction_type) AS kind,
           CAST(transaction_amount AS DECIMAL(24,6)) AS amount
    FROM clean_deposits JOIN people USING (user_id) WHERE transaction_created IS NOT NULL
),
firsts AS (
    SELECT affiliate, strftime(min(transaction_created) + INTERVAL 3 HOUR, '%Y-%m') AS month
    FROM clean_deposits JOIN people USING (user_id) WHERE lower(transaction_type) = 'deposit' GROUP BY user_id, affiliate
),
events AS (
    SELECT affiliate, strftime(registered + INTERVAL 3 HOUR, '%Y-%m') AS month, 'registration' AS kind, NULL AS amount FROM people
    UNION ALL SELECT affiliate, month, 'first', NULL FROM firsts
    UNION ALL SELECT affiliate, month, kind, amount FROM paid
    UNION ALL SELECT affiliate, strftime(position_created + INTERVAL 3 HOUR, '%Y-%m'), 'trade', CAST(gross_pnl AS DECIMAL(24,6))
    FROM clean_trades JOIN people USING (user_id)
)
SELECT month, affiliate, count(*) FILTER (kind = 'registration') AS registrations, count(*) FILTER (kind = 'first') AS ftd,
       count(*) FILTER (kind = 'deposit') AS deposit_count,
       CAST(coalesce(sum(amount) FILTER (kind = 'deposit'), 0) AS DOUBLE) AS deposit_sum,
       CAST(coalesce(sum(CASE kind WHEN 'deposit' THEN amount WHEN 'withdrawal' THEN -amount END), 0) AS DOUBLE) AS in_out,
       CAST(0 - coalesce(sum(amount) FILTER (kind = 'trade'), 0) AS DOUBLE) AS pnl
FROM events WHERE month IS NOT NULL GROUP BY month, affiliate
"""

# Compares every account with all others of its group, one by one.
AFFILIATE_PAYOUT_REVIEW_SQL = f"""
WITH {_ALL},
linked AS ({LINKED_ACCOUNTS_SQL}),
firsts AS (
    SELECT user_id, min(transaction_created) AS first_deposit FROM clean_deposits
    WHERE {_DEP} AND transaction_created IS NOT NULL GROUP BY user_id
)
SELECT u.user_id, u.aff AS affiliate, f.first_deposit,
       CASE WHEN EXISTS (SELECT 1 FROM linked mine JOIN linked other USING (group_id) JOIN firsts o ON o.user_id = other.user_id
                         WHERE mine.user_id = u.user_id AND other.user_id <> u.user_id
                           AND (o.first_deposit < f.first_deposit OR (o.first_deposit = f.first_deposit AND o.user_id < u.user_id)))
            THEN 'repeat_person'
            WHEN NOT EXISTS (SELECT 1 FROM clean_trades t WHERE t.user_id = u.user_id AND t.position_created >= f.first_deposit)
            THEN 'no_trade' ELSE 'payable' END AS verdict
FROM latest_users u JOIN firsts f ON f.user_id = u.user_id WHERE u.aff IS NOT NULL
"""

_MEMBERS_BY_MONTH = "\nUNION ALL\n".join(
    f"SELECT as_of, '{segment}' AS segment, user_id FROM features WHERE {rule.replace(AS_OF, 'as_of')}"
    for _, segment, rule in [*_SEGMENT_RULES, ("", "all", "true")]
)
SEGMENT_OUTCOMES_SQL = f"""
WITH {_ALL},
months AS (SELECT m AS as_of FROM range(TIMESTAMP '2024-09-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) AS r(m)),
paid AS (SELECT * FROM clean_deposits WHERE {_DEP}),
features AS (
    SELECT m.as_of, u.user_id, u.registered, u.training_balance, coalesce(d.n, 0) AS deposit_count, t.last_trade, t.net_pnl
    FROM months m CROSS JOIN latest_users u
    LEFT JOIN (SELECT as_of, user_id, count(*) AS n FROM paid JOIN months ON transaction_created <= as_of GROUP BY ALL) d
           ON d.as_of = m.as_of AND d.user_id = u.user_id
    LEFT JOIN (SELECT as_of, user_id, max(position_created) AS last_trade, {_money('net_pnl_real')} AS net_pnl
               FROM clean_trades JOIN months ON position_created <= as_of GROUP BY ALL) t
           ON t.as_of = m.as_of AND t.user_id = u.user_id
    WHERE u.registered IS NULL OR u.registered <= m.as_of
),
members AS ({_MEMBERS_BY_MONTH}),
later_paid AS (
    SELECT as_of, user_id, sum(CAST(transaction_amount AS DECIMAL(24,6))) AS amount
    FROM paid JOIN months ON transaction_created > as_of AND transaction_created <= as_of + INTERVAL 30 DAY GROUP BY ALL
),
later_traded AS (
    SELECT DISTINCT as_of, user_id FROM clean_trades JOIN months ON position_created > as_of AND position_created <= as_of + INTERVAL 30 DAY
),
segments AS (SELECT unnest([{', '.join(f"'{name}'" for _, name, _ in _SEGMENT_RULES)}, 'all']) AS segment)
SELECT g.as_of, s.segment, count(m.user_id) AS members, count(p.user_id) AS depositors,
       CAST(coalesce(sum(p.amount), 0) AS DOUBLE) AS deposit_total, count(t.user_id) AS traders
FROM months g CROSS JOIN segments s
LEFT JOIN members m ON m.as_of = g.as_of AND m.segment = s.segment
LEFT JOIN later_paid p ON p.as_of = m.as_of AND p.user_id = m.user_id
LEFT JOIN later_traded t ON t.as_of = m.as_of AND t.user_id = m.user_id
GROUP BY g.as_of, s.segment
"""

_PERSONAL = ("email", "phone", "first_name", "last_name", "age", "gender", "city", "android_advertising_id", "idfa")
PRIVACY_RETENTION_RUN_SQL = f"""
WITH {_ALL},
times AS (
    SELECT user_id, registered AS moment FROM latest_users UNION ALL SELECT user_id, transaction_created FROM clean_deposits
    UNION ALL SELECT user_id, position_created FROM clean_trades
),
activity AS (SELECT user_id, max(moment) AS last_activity FROM times WHERE moment <= {AS_OF} GROUP BY user_id),
judged AS (
    SELECT u.*, a.last_activity, coalesce(a.last_activity < {AS_OF} - INTERVAL 180 DAY, false) AS blanked
    FROM latest_users u LEFT JOIN activity a ON a.user_id = u.user_id
)
SELECT user_id, last_activity, blanked, {', '.join(f'CASE WHEN NOT blanked THEN {c} END AS {c}' for c in _PERSONAL)} FROM judged
"""

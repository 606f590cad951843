"""Building blocks of reference SQL (DuckDB dialect) for the jobs' own tests.

Each job with a reference query states, in plain SQL over the tables as views,
what it returns; the tests compare the Spark job with it.  The blocks below
restate the standardisation rules in SQL so those queries stay readable:
``standardized(source, column, p)`` wraps a query and adds, for one column,
``p_s`` (trimmed text), ``p_n`` (number text), ``p_num`` (double), ``p_day``
(date), ``p_mom`` (timestamp), ``p_key`` (canonical key) and ``p_id`` (ID form).
"""

from __future__ import annotations

# White space as Python's str.strip() sees it.
_WS = (r"[\t\n\x{000B}\f\r \x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"(?:[ T]([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]+))?)?)?"
_YEAR_FIRST = r"([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2}))" + _TIME
_DAY_FIRST = r"([0-9]{1,2})(?:-([0-9]{1,2})-|/([0-9]{1,2})/)([0-9]{4})" + _TIME


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _g(s: str, pattern: str, i: int) -> str:
    return f"nullif(regexp_extract({s}, '{pattern}', {i}), '')"


def standardized(source: str, column: str, p: str, digits: int = 15) -> str:
    """``source`` (a query or table name) with the standardised forms of ``column``."""
    s = f"{p}_s"
    step1 = f"SELECT *, {strip(f'CAST({column} AS VARCHAR)')} AS {s} FROM ({source})"
    unified = (
        f"CASE WHEN strpos({s}, ',') > 0 AND strpos({s}, '.') > 0 AND regexp_matches({s}, ',[^.]*$') "
        f"THEN replace(replace({s}, '.', ''), ',', '.') "
        f"WHEN strpos({s}, ',') > 0 AND strpos({s}, '.') > 0 THEN replace({s}, ',', '') "
        f"WHEN strpos({s}, ',') > 0 THEN replace({s}, ',', '.') ELSE {s} END"
    )
    yf = f"regexp_full_match({s}, '{_YEAR_FIRST}')"
    dfm = f"regexp_full_match({s}, '{_DAY_FIRST}')"
    step2 = (
        f"SELECT *, {unified} AS {p}_u, "
        f"CASE WHEN {yf} THEN 1 WHEN {dfm} THEN 0 END AS {p}_yf, "
        f"CAST(CASE WHEN {yf} THEN {_g(s, '^' + _YEAR_FIRST + '$', 1)} "
        f"ELSE {_g(s, '^' + _DAY_FIRST + '$', 4)} END AS INTEGER) AS {p}_y, "
        f"CAST(CASE WHEN {yf} THEN coalesce({_g(s, '^' + _YEAR_FIRST + '$', 2)}, "
        f"{_g(s, '^' + _YEAR_FIRST + '$', 4)}) ELSE {_g(s, '^' + _DAY_FIRST + '$', 1)} END AS INTEGER) AS {p}_f1, "
        f"CAST(CASE WHEN {yf} THEN coalesce({_g(s, '^' + _YEAR_FIRST + '$', 3)}, "
        f"{_g(s, '^' + _YEAR_FIRST + '$', 5)}) ELSE coalesce({_g(s, '^' + _DAY_FIRST + '$', 2)}, "
        f"{_g(s, '^' + _DAY_FIRST + '$', 3)}) END AS INTEGER) AS {p}_f2, "
        f"coalesce(CAST(CASE WHEN {yf} THEN {_g(s, '^' + _YEAR_FIRST + '$', 6)} "
        f"ELSE {_g(s, '^' + _DAY_FIRST + '$', 5)} END AS INTEGER), 0) AS {p}_hh, "
        f"coalesce(CAST(CASE WHEN {yf} THEN {_g(s, '^' + _YEAR_FIRST + '$', 7)} "
        f"ELSE {_g(s, '^' + _DAY_FIRST + '$', 6)} END AS INTEGER), 0) AS {p}_mi, "
        f"coalesce(CAST(CASE WHEN {yf} THEN {_g(s, '^' + _YEAR_FIRST + '$', 8)} "
        f"ELSE {_g(s, '^' + _DAY_FIRST + '$', 7)} END AS INTEGER), 0) AS {p}_ss, "
        f"coalesce(CASE WHEN {yf} THEN {_g(s, '^' + _YEAR_FIRST + '$', 9)} "
        f"ELSE {_g(s, '^' + _DAY_FIRST + '$', 8)} END, '0') AS {p}_ff "
        f"FROM ({step1})"
    )
    month = f"CASE WHEN {p}_yf = 1 THEN {p}_f1 WHEN {p}_f2 > 12 THEN {p}_f1 ELSE {p}_f2 END"
    day = f"CASE WHEN {p}_yf = 1 THEN {p}_f2 WHEN {p}_f2 > 12 THEN {p}_f2 ELSE {p}_f1 END"
    date_text = f"printf('%04d-%02d-%02d', {p}_y, {month}, {day})"
    step3 = (
        f"SELECT *, CASE WHEN lower({s}) IN ('', 'nan', 'none') THEN NULL "
        f"WHEN regexp_full_match({p}_u, '{NUMBER}') THEN {p}_u END AS {p}_n, "
        f"CASE WHEN {p}_yf IS NOT NULL THEN TRY_CAST({date_text} AS DATE) END AS {p}_day, "
        f"CASE WHEN {p}_yf IS NOT NULL THEN TRY_CAST({date_text} || printf(' %02d:%02d:%02d.', "
        f"{p}_hh, {p}_mi, {p}_ss) || rpad(left({p}_ff, 6), 6, '0') AS TIMESTAMP) END AS {p}_mom "
        f"FROM ({step2})"
    )
    num = f"TRY_CAST({p}_n AS DOUBLE)"
    frac = f"format('{{:.{digits}g}}', {num})"
    canonical = (
        f"CASE WHEN {num} = round({num}) AND TRY_CAST({num} AS BIGINT) IS NOT NULL "
        f"THEN CAST(CAST({num} AS BIGINT) AS VARCHAR) WHEN {num} = round({num}) THEN {s} "
        f"WHEN strpos({frac}, 'e') > 0 THEN rtrim(rtrim(CAST(CAST({frac} AS DECIMAL(38,30)) AS VARCHAR), '0'), '.') "
        f"ELSE {frac} END"
    )
    digits = f"CASE WHEN ltrim({s}, '0') = '' THEN '0' ELSE ltrim({s}, '0') END"
    packed = f"replace(replace({s}, '-', ''), ' ', '')"
    key = (
        f"CASE WHEN {s} IS NULL THEN '' WHEN regexp_full_match({s}, '[0-9]+') THEN {digits} "
        f"WHEN {p}_n IS NOT NULL THEN {canonical} "
        f"WHEN {p}_day IS NOT NULL THEN strftime({p}_day, '%Y-%m-%d') ELSE {s} END"
    )
    ident = (
        f"CASE WHEN {s} IS NULL THEN '' WHEN regexp_full_match({packed}, '[0-9]+') THEN {packed} "
        f"WHEN {p}_day IS NOT NULL THEN strftime({p}_day, '%Y-%m-%d') "
        f"WHEN {p}_n IS NOT NULL THEN ({key}) ELSE {s} END"
    )
    return (f"SELECT *, {num} AS {p}_num, {key} AS {p}_key, {ident} AS {p}_id "
            f"FROM ({step3})")


def values_differ(a: str, b: str) -> str:
    """SQL for the value test between the standardised prefixes ``a`` and ``b``."""
    sa, sb = f"coalesce({a}_s, '')", f"coalesce({b}_s, '')"
    return (f"CASE WHEN {sa} = {sb} THEN false "
            f"WHEN {a}_num IS NOT NULL AND {b}_num IS NOT NULL THEN {a}_num <> {b}_num "
            f"WHEN {a}_day IS NOT NULL AND {b}_day IS NOT NULL THEN {a}_day <> {b}_day "
            f"ELSE true END")


def contains_pair(a: str, b: str) -> str:
    """SQL for the containment test between two trimmed texts."""
    return (f"CASE WHEN length({a}) < 3 OR length({b}) < 3 THEN {a} = {b} "
            f"ELSE strpos({a}, {b}) > 0 OR strpos({b}, {a}) > 0 END")


def voucher_code(source: str) -> str:
    """``source`` (with voucher_type, point_of_sale, voucher_number) plus voucher_code and letter."""
    def padded(col: str, width: int) -> str:
        t = f"replace({strip(col)}, ',', '.')"
        d = f"TRY_CAST({t} AS DOUBLE)"
        ok = f"regexp_full_match({t}, '{NUMBER}') AND isfinite({d})"
        txt = f"CAST(TRY_CAST(trunc({d}) AS HUGEINT) AS VARCHAR)"
        neg = f"starts_with({txt}, '-')"
        body = f"substr({txt}, 2)"
        pad = (f"CASE WHEN {neg} AND length({body}) >= {width - 1} THEN {txt} "
               f"WHEN {neg} THEN '-' || lpad({body}, {width - 1}, '0') "
               f"WHEN length({txt}) >= {width} THEN {txt} ELSE lpad({txt}, {width}, '0') END")
        return f"CASE WHEN {ok} AND {txt} IS NOT NULL THEN {pad} ELSE '{'0' * width}' END"

    code = "regexp_extract(voucher_type, '^([0-9]+)[ \\t\\n\\x{000B}\\f\\r]*(-|$)', 1)"
    typed = f"CASE WHEN {code} <> '' THEN printf('%03d', TRY_CAST({code} AS BIGINT)) END"
    return (
        f"SELECT src.*, coalesce(vt.letter, '') AS letter, "
        f"{padded('point_of_sale', 4)} || {padded('voucher_number', 8)} || coalesce(vt.letter, '') "
        f"AS voucher_code FROM ({source}) src LEFT JOIN voucher_types vt ON vt.type_code = {typed}"
    )

"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is a self-contained query over the input tables registered as
views under their own names (``app_log``, ``db_changes``, ``table_process``,
``order_info``, ``order_detail``, ``payment_info``, ``log_lines``).  The test
suite runs them with DuckDB and compares their rows with the Spark jobs'.  They
are written the direct way (whole-table windows, per-row JSON functions), which
is what makes them a useful second opinion, not a plan to run at scale.
"""

# ---------------------------------------------------------------- shared pieces

PAGE_EVENTS = "(SELECT * FROM app_log WHERE page IS NOT NULL AND start IS NULL)"

# Text time in exactly 'yyyy-MM-dd HH:mm:ss' as epoch milliseconds, NULL when unusable.
def _text_ms(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN epoch_ms(try_strptime({col}, '%Y-%m-%d %H:%M:%S')) END)")


# Cleaned change records, current rules and routed records.
ROUTING_CTES = f"""
ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) AS rn FROM db_changes) WHERE rn = 1),
typed AS (
  SELECT seq, database, "table", CASE WHEN starts_with(type, 'bootstrap-') THEN substr(type, 11) ELSE type END AS type,
         data, ts, try_cast(data AS JSON) AS j
  FROM ch),
sized AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN
      2 + coalesce((SELECT sum(length(to_json(k)) + 1 + length(CAST(json_extract(j, '$."' || k || '"') AS VARCHAR)))
                    + count(*) - 1
               FROM unnest(json_keys(j)) AS t(k)
               WHERE json_type(json_extract(j, '$."' || k || '"')) <> 'NULL'), 0)
    END AS compact_len
  FROM typed),
cleaned AS (
  SELECT seq, database, "table", type, data, ts FROM sized
  WHERE database IS NOT NULL AND "table" IS NOT NULL AND data IS NOT NULL AND type IN ('insert', 'update')
    AND compact_len > 10),
rules AS (
  SELECT source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend, seq AS rule_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY source_table, operate_type ORDER BY seq DESC) AS rn
        FROM table_process WHERE is_add) WHERE rn = 1),
routed AS (
  SELECT c.seq, c.database, c."table", c.type, c.data, c.ts, r.sink_type, r.sink_table, r.sink_columns,
         coalesce(r.sink_pk, 'id') AS sink_pk, r.sink_extend
  FROM cleaned c JOIN rules r ON c."table" = r.source_table AND c.type = r.operate_type)
"""

# Current dimension rows as cells (sink_table, pk, column, value).
DIM_CTES = ROUTING_CTES + """,
keyed AS (
  SELECT *, array_to_string(list_transform(string_split(sink_pk, ','), lambda n: json_extract_string(data, '$."' || trim(n) || '"')), ',') AS pk,
         list_bool_or(list_transform(string_split(sink_pk, ','), lambda n: json_extract_string(data, '$."' || trim(n) || '"') IS NULL)) AS pk_missing
  FROM routed WHERE sink_type = 'hbase'),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sink_table, pk ORDER BY seq DESC) AS rn
                 FROM keyed WHERE NOT pk_missing) WHERE rn = 1),
cells AS (
  SELECT DISTINCT sink_table, pk, trim(c) AS "column", json_extract_string(data, '$."' || trim(c) || '"') AS value
  FROM latest, unnest(string_split(sink_columns, ',')) AS t(c) WHERE trim(c) <> '')
"""


def _dim(table: str, *columns: str) -> str:
    cols = ", ".join(f"max(CASE WHEN \"column\" = '{c}' THEN value END) AS {c}" for c in columns)
    return f"(SELECT pk, {cols} FROM cells WHERE sink_table = '{table}' GROUP BY pk)"


ORDER_WIDE_CTES = DIM_CTES + f""",
o AS (SELECT *, {_text_ms('create_time')} AS create_ms FROM (SELECT DISTINCT * FROM order_info)),
d AS (SELECT *, {_text_ms('create_time')} AS create_ms FROM (SELECT DISTINCT * FROM order_detail)),
pairs AS (
  SELECT d.id AS detail_id, o.id AS order_id, d.sku_id, d.split_total_amount, o.province_id, o.create_ms
  FROM d JOIN o ON d.order_id = o.id AND d.create_ms BETWEEN o.create_ms - 10000 AND o.create_ms + 10000
  WHERE o.create_ms IS NOT NULL AND d.create_ms IS NOT NULL),
prov AS {_dim('dim_base_province', 'name', 'area_code', 'iso_code', 'iso_3166_2')},
wide AS (
  SELECT pairs.*, prov.name AS province_name, prov.area_code AS province_area_code,
         prov.iso_code AS province_iso_code, prov.iso_3166_2 AS province_3166_2_code
  FROM pairs LEFT JOIN prov ON CAST(pairs.province_id AS VARCHAR) = prov.pk)
"""


def _window_text(expr: str) -> str:
    return f"strftime(epoch_ms({expr}), '%Y-%m-%d %H:%M:%S')"


# ---------------------------------------------------------------- behaviour log

REPAIR_IS_NEW = """
SELECT seq, common.mid AS mid, ts,
       CASE WHEN common.mid IS NOT NULL
             AND row_number() OVER (PARTITION BY common.mid ORDER BY ts, seq) = 1 THEN '1' ELSE '0' END AS is_new
FROM app_log
"""

SESSION_ENTRIES = f"""
SELECT seq, common.mid AS mid, ts, page.page_id AS page_id FROM {PAGE_EVENTS}
WHERE page.last_page_id IS NULL OR page.last_page_id = ''
"""

SEARCH_TERMS = f"""
SELECT seq, common.mid AS mid, ts, page.item AS keyword FROM {PAGE_EVENTS}
WHERE page.page_id = 'good_list' AND page.item_type = 'keyword' AND page.item IS NOT NULL
"""

PRODUCT_CLICKS = f"""
SELECT seq, try_cast(page.item AS BIGINT) AS sku_id, 1::BIGINT AS click_ct, ts FROM {PAGE_EVENTS}
WHERE page.page_id = 'good_detail' AND page.item_type = 'sku_id'
  AND regexp_full_match(page.item, '[0-9]+') AND try_cast(page.item AS BIGINT) IS NOT NULL
"""

EXPLODE_DISPLAYS = """
SELECT seq, pos::INTEGER AS pos, common.mid AS mid, common.ch AS ch, common.vc AS vc, common.ar AS ar, ts,
       page.page_id AS page_id, coalesce(page.item, d.item) AS item, coalesce(page.item_type, d.item_type) AS item_type,
       d.display_type AS display_type, d."order" AS display_order, d.pos_id AS pos_id
FROM (SELECT *, unnest(displays) AS d, generate_subscripts(displays, 1) AS pos
      FROM app_log WHERE start IS NULL AND displays IS NOT NULL)
WHERE d IS NOT NULL
"""

DAILY_UNIQUE_VISITOR = f"""
SELECT mid, dt, seq, ts, page_id, ch, vc, ar, uid FROM (
  SELECT common.mid AS mid, CAST(epoch_ms(ts) AS DATE) AS dt, seq, ts, page.page_id AS page_id,
         common.ch AS ch, common.vc AS vc, common.ar AS ar, common.uid AS uid,
         row_number() OVER (PARTITION BY common.mid, CAST(epoch_ms(ts) AS DATE) ORDER BY ts, seq) AS rn
  FROM {PAGE_EVENTS} WHERE common.mid IS NOT NULL)
WHERE rn = 1
"""


def _bounce_sql(timeout_only: bool) -> str:
    next_entry = "" if timeout_only else " OR next_entry"
    return f"""
WITH p AS (SELECT seq, common.mid AS mid, ts, page.page_id AS page_id,
                  (page.last_page_id IS NULL OR page.last_page_id = '') AS entry FROM {PAGE_EVENTS}),
n AS (SELECT *, lead(ts) OVER w AS next_ts, lead(entry) OVER w AS next_entry
      FROM p WINDOW w AS (PARTITION BY mid ORDER BY ts, seq))
SELECT seq, mid, ts, page_id FROM n WHERE entry AND (next_ts IS NULL OR next_ts - ts >= 5000{next_entry})
"""


USER_JUMP_DETAIL = _bounce_sql(False)
USER_JUMP_TIMEOUT_ONLY = _bounce_sql(True)

LATE_LOG_EVENTS = f"""
WITH p AS (SELECT seq, common.mid AS mid, ts FROM {PAGE_EVENTS}),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM p)
SELECT seq, mid, ts, m - ts AS lag_ms FROM m
WHERE m IS NOT NULL AND (ts // 5000) * 5000 + 5000 <= m - 20000
"""

VISITOR_STATS = f"""
WITH firsts AS (SELECT common.mid AS mid, arg_min(seq, (ts, seq)) AS first_seq FROM app_log
                WHERE common.mid IS NOT NULL GROUP BY 1),
p AS (SELECT a.*, CASE WHEN f.first_seq IS NULL THEN '0' ELSE '1' END AS is_new_fixed
      FROM {PAGE_EVENTS} a LEFT JOIN firsts f ON a.seq = f.first_seq),
dv AS ({DAILY_UNIQUE_VISITOR}),
uj AS ({USER_JUMP_DETAIL}),
flags AS (
  SELECT p.ts, p.common.vc AS vc, p.common.ch AS ch, p.common.ar AS ar, p.is_new_fixed AS is_new,
         1 AS pv, coalesce(p.page.during_time, 0) AS dur,
         CASE WHEN p.page.last_page_id IS NULL OR p.page.last_page_id = '' THEN 1 ELSE 0 END AS sv,
         CASE WHEN dv.seq IS NULL THEN 0 ELSE 1 END AS uv, CASE WHEN uj.seq IS NULL THEN 0 ELSE 1 END AS bj
  FROM p LEFT JOIN dv ON p.seq = dv.seq LEFT JOIN uj ON p.seq = uj.seq)
SELECT {_window_text('(ts // 5000) * 5000')} AS stt, {_window_text('(ts // 5000) * 5000 + 5000')} AS edt,
       vc, ch, ar, is_new, sum(uv)::BIGINT AS uv_ct, sum(pv)::BIGINT AS pv_ct, sum(sv)::BIGINT AS sv_ct,
       sum(bj)::BIGINT AS uj_ct, sum(dur)::BIGINT AS dur_sum
FROM flags GROUP BY ALL
"""

# ---------------------------------------------------------------- change records

CURRENT_ROUTING_RULES = "WITH " + ROUTING_CTES + """
SELECT source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend FROM rules
"""

CLEAN_CDC = "WITH " + ROUTING_CTES + "SELECT seq, database, \"table\", type, data FROM cleaned"

ROUTE_CDC = "WITH " + ROUTING_CTES + """
SELECT seq, database, "table", type, sink_type, sink_table, sink_columns, sink_pk, sink_extend FROM routed
"""

CDC_UNMATCHED = "WITH " + ROUTING_CTES + """
SELECT c.seq, c.database, c."table", c.type FROM cleaned c
WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE r.source_table = c."table" AND r.operate_type = c.type)
"""

SPLIT_BY_SINK = "WITH " + ROUTING_CTES + """
SELECT seq, CASE sink_type WHEN 'kafka' THEN 'fact' ELSE 'dim' END AS side, sink_table, "table"
FROM routed WHERE sink_type IN ('kafka', 'hbase')
"""

DIM_UPSERT = "WITH " + DIM_CTES + "SELECT sink_table, pk, \"column\", value FROM cells"

# ---------------------------------------------------------------- wide tables and reports

PARSE_ORDER_TIMES = f"""
SELECT id, substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour,
       {_text_ms('create_time')} AS create_ts
FROM (SELECT DISTINCT * FROM order_info) WHERE {_text_ms('create_time')} IS NOT NULL
"""

ORDER_DETAIL_JOIN = f"""
WITH o AS (SELECT *, {_text_ms('create_time')} AS create_ms FROM (SELECT DISTINCT * FROM order_info)),
d AS (SELECT *, {_text_ms('create_time')} AS create_ms FROM (SELECT DISTINCT * FROM order_detail))
SELECT d.id AS detail_id, o.id AS order_id, d.sku_id, d.sku_name, d.sku_num, d.order_price, d.split_total_amount,
       d.split_activity_amount, d.split_coupon_amount, o.user_id, o.province_id, o.order_status, o.total_amount,
       o.create_time
FROM d JOIN o ON d.order_id = o.id AND d.create_ms BETWEEN o.create_ms - 10000 AND o.create_ms + 10000
"""

ENRICH_PROVINCE = "WITH " + DIM_CTES + f""",
prov AS {_dim('dim_base_province', 'name', 'area_code', 'iso_code', 'iso_3166_2')}
SELECT o.id AS order_id, o.province_id, prov.name AS province_name, prov.area_code AS province_area_code,
       prov.iso_code AS province_iso_code, prov.iso_3166_2 AS province_3166_2_code
FROM (SELECT DISTINCT id, province_id FROM order_info) o LEFT JOIN prov ON CAST(o.province_id AS VARCHAR) = prov.pk
"""

PROVINCE_STATS = "WITH " + ORDER_WIDE_CTES + f"""
SELECT {_window_text('(create_ms // 5000) * 5000')} AS stt, {_window_text('(create_ms // 5000) * 5000 + 5000')} AS edt,
       province_id, province_name, province_area_code AS area_code, province_iso_code AS iso_code,
       province_3166_2_code AS iso_3166_2, count(DISTINCT order_id)::BIGINT AS order_count,
       CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(20,2)) AS order_amount
FROM wide GROUP BY ALL
"""

FACTS_CTES = ROUTING_CTES + """,
facts AS (SELECT seq, "table" AS source_table, data FROM routed WHERE sink_type = 'kafka'),
measured AS (
  SELECT seq, source_table, data,
         CASE WHEN regexp_full_match(json_extract_string(data, '$.sku_id'), '[0-9]+')
              THEN try_cast(json_extract_string(data, '$.sku_id') AS BIGINT) END AS sku_id,
         """ + _text_ms("json_extract_string(data, '$.create_time')") + """ AS ts
  FROM facts)
"""


def _fact_measure(table: str, select: str) -> str:
    return ("WITH " + FACTS_CTES + f"SELECT {select} FROM measured "
            f"WHERE source_table = '{table}' AND sku_id IS NOT NULL AND ts IS NOT NULL")


PRODUCT_FAVORITES = _fact_measure("favor_info", "seq, sku_id, 1::BIGINT AS favor_ct, ts")
PRODUCT_CARTS = _fact_measure("cart_info", "seq, sku_id, 1::BIGINT AS cart_ct, ts")
PRODUCT_REFUNDS = _fact_measure(
    "refund_payment",
    "seq, sku_id, CASE WHEN regexp_full_match(json_extract_string(data, '$.order_id'), '[0-9]+') "
    "THEN try_cast(json_extract_string(data, '$.order_id') AS BIGINT) END AS order_id, "
    "coalesce(try_cast(json_extract_string(data, '$.total_amount') AS DECIMAL(20,2)), 0) AS refund_amount, ts")
PRODUCT_COMMENTS = _fact_measure(
    "comment_info",
    "seq, sku_id, 1::BIGINT AS comment_ct, CASE WHEN json_extract_string(data, '$.appraise') IN ('1204', '1205') "
    "THEN 1 ELSE 0 END::BIGINT AS good_comment_ct, ts")

PRODUCT_DISPLAYS = f"""
SELECT seq, pos, try_cast(item AS BIGINT) AS sku_id, 1::BIGINT AS display_ct, ts FROM ({EXPLODE_DISPLAYS})
WHERE regexp_full_match(item, '[0-9]+') AND try_cast(item AS BIGINT) IS NOT NULL
"""

FULL_WIDE_CTES = DIM_CTES + f""",
o AS (SELECT *, {_text_ms('create_time')} AS create_ms FROM (SELECT DISTINCT * FROM order_info)),
d AS (SELECT *, {_text_ms('create_time')} AS create_ms FROM (SELECT DISTINCT * FROM order_detail)),
prov AS {_dim('dim_base_province', 'name', 'area_code', 'iso_code', 'iso_3166_2')},
usr AS {_dim('dim_user_info', 'gender', 'birthday')},
sku AS {_dim('dim_sku_info', 'sku_name', 'price', 'spu_id', 'tm_id', 'category3_id')},
spu AS {_dim('dim_spu_info', 'spu_name')},
tm AS {_dim('dim_base_trademark', 'tm_name')},
cat AS {_dim('dim_base_category3', 'name')},
flat AS (
  SELECT try_cast(sku.pk AS BIGINT) AS sku_id, sku.sku_name, try_cast(sku.price AS DECIMAL(20,2)) AS price,
         try_cast(sku.spu_id AS BIGINT) AS spu_id, spu.spu_name, try_cast(sku.tm_id AS BIGINT) AS tm_id, tm.tm_name,
         try_cast(sku.category3_id AS BIGINT) AS category3_id, cat.name AS category3_name
  FROM sku LEFT JOIN spu ON try_cast(sku.spu_id AS BIGINT) = try_cast(spu.pk AS BIGINT)
           LEFT JOIN tm ON try_cast(sku.tm_id AS BIGINT) = try_cast(tm.pk AS BIGINT)
           LEFT JOIN cat ON try_cast(sku.category3_id AS BIGINT) = try_cast(cat.pk AS BIGINT)),
wide AS (
  SELECT d.id AS detail_id, o.id AS order_id, d.sku_id, d.sku_num, o.province_id, o.user_id, flat.spu_id,
         flat.tm_id, flat.category3_id,
         CAST(trunc(datediff('day', CASE WHEN regexp_full_match(usr.birthday, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                                      THEN try_cast(usr.birthday AS DATE) END, DATE '2024-03-11') / 365) AS INTEGER)
           AS user_age,
         d.order_price, o.total_amount, o.activity_reduce_amount, o.coupon_reduce_amount, o.original_total_amount,
         o.freight_fee, CAST(NULL AS DECIMAL(20,2)) AS split_freight_fee, d.split_activity_amount,
         d.split_coupon_amount, d.split_total_amount,
         CASE WHEN flat.sku_id IS NULL THEN d.sku_name ELSE flat.sku_name END AS sku_name,
         o.order_status, o.expire_time, o.create_time, o.operate_time, substr(o.create_time, 1, 10) AS create_date,
         substr(o.create_time, 12, 2) AS create_hour, prov.name AS province_name,
         prov.area_code AS province_area_code, prov.iso_code AS province_iso_code,
         prov.iso_3166_2 AS province_3166_2_code, usr.gender AS user_gender, flat.spu_name, flat.tm_name,
         flat.category3_name, o.create_ms
  FROM d JOIN o ON d.order_id = o.id AND d.create_ms BETWEEN o.create_ms - 10000 AND o.create_ms + 10000
  LEFT JOIN prov ON CAST(o.province_id AS VARCHAR) = prov.pk
  LEFT JOIN usr ON CAST(o.user_id AS VARCHAR) = usr.pk
  LEFT JOIN flat ON d.sku_id = flat.sku_id),
p AS (SELECT *, {_text_ms('create_time')} AS payment_ms FROM (SELECT DISTINCT * FROM payment_info)),
pwide AS (
  SELECT p.id AS payment_id, wide.detail_id, wide.order_id, wide.sku_id, wide.user_id, wide.province_id,
         wide.total_amount, wide.split_total_amount, p.payment_type, p.subject,
         p.create_time AS payment_create_time, p.callback_time, wide.create_time AS order_create_time, p.payment_ms
  FROM p JOIN wide ON p.order_id = wide.order_id
   AND wide.create_ms BETWEEN p.payment_ms - 2700000 AND p.payment_ms + 10000)
"""

ORDER_WIDE = "WITH " + FULL_WIDE_CTES + "SELECT * EXCLUDE (create_ms) FROM wide"
PAYMENT_WIDE = "WITH " + FULL_WIDE_CTES + "SELECT * EXCLUDE (payment_ms) FROM pwide"

ALL_CTES = FULL_WIDE_CTES + """,
facts AS (SELECT seq, "table" AS source_table, data FROM routed WHERE sink_type = 'kafka'),
measured AS (
  SELECT seq, source_table, data,
         CASE WHEN regexp_full_match(json_extract_string(data, '$.sku_id'), '[0-9]+')
              THEN try_cast(json_extract_string(data, '$.sku_id') AS BIGINT) END AS sku_id,
         """ + _text_ms("json_extract_string(data, '$.create_time')") + """ AS ts
  FROM facts),
refunds AS (
  SELECT sku_id, ts, CASE WHEN regexp_full_match(json_extract_string(data, '$.order_id'), '[0-9]+')
                     THEN try_cast(json_extract_string(data, '$.order_id') AS BIGINT) END AS order_id,
         coalesce(try_cast(json_extract_string(data, '$.total_amount') AS DECIMAL(20,2)), 0) AS refund_amount
  FROM measured WHERE source_table = 'refund_payment' AND sku_id IS NOT NULL AND ts IS NOT NULL),
page_events AS """ + PAGE_EVENTS + """,
displays AS (
  SELECT try_cast(coalesce(page.item, d.item) AS BIGINT) AS sku_id, ts FROM (
    SELECT page, ts, unnest(displays) AS d FROM app_log WHERE start IS NULL AND displays IS NOT NULL)
  WHERE d IS NOT NULL AND regexp_full_match(coalesce(page.item, d.item), '[0-9]+')
    AND try_cast(coalesce(page.item, d.item) AS BIGINT) IS NOT NULL),
clicks AS (
  SELECT try_cast(page.item AS BIGINT) AS sku_id, ts FROM page_events
  WHERE page.page_id = 'good_detail' AND page.item_type = 'sku_id' AND regexp_full_match(page.item, '[0-9]+')
    AND try_cast(page.item AS BIGINT) IS NOT NULL),
units AS (
  SELECT sku_id, ts, 1 AS display_ct, 0 AS click_ct, 0 AS favor_ct, 0 AS cart_ct, 0 AS order_sku_num,
         0::DECIMAL(20,2) AS order_amount, 0::DECIMAL(20,2) AS payment_amount, 0::DECIMAL(20,2) AS refund_amount,
         0 AS comment_ct, 0 AS good_comment_ct, NULL::BIGINT AS order_id, NULL::BIGINT AS paid_order_id,
         NULL::BIGINT AS refund_order_id FROM displays
  UNION ALL SELECT sku_id, ts, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, NULL, NULL, NULL FROM clicks
  UNION ALL SELECT sku_id, ts, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, NULL, NULL, NULL FROM measured
    WHERE source_table = 'favor_info' AND sku_id IS NOT NULL AND ts IS NOT NULL
  UNION ALL SELECT sku_id, ts, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, NULL, NULL, NULL FROM measured
    WHERE source_table = 'cart_info' AND sku_id IS NOT NULL AND ts IS NOT NULL
  UNION ALL SELECT sku_id, create_ms, 0, 0, 0, 0, coalesce(sku_num, 0), coalesce(split_total_amount, 0), 0, 0, 0, 0,
    order_id, NULL, NULL FROM wide
  UNION ALL SELECT sku_id, payment_ms, 0, 0, 0, 0, 0, 0, coalesce(split_total_amount, 0), 0, 0, 0, NULL, order_id,
    NULL FROM pwide
  UNION ALL SELECT sku_id, ts, 0, 0, 0, 0, 0, 0, 0, refund_amount, 0, 0, NULL, NULL, order_id FROM refunds
  UNION ALL SELECT sku_id, ts, 0, 0, 0, 0, 0, 0, 0, 0, 1,
    CASE WHEN json_extract_string(data, '$.appraise') IN ('1204', '1205') THEN 1 ELSE 0 END, NULL, NULL, NULL
    FROM measured WHERE source_table = 'comment_info' AND sku_id IS NOT NULL AND ts IS NOT NULL)
"""

DISTINCT_ORDER_COUNTS = "WITH " + ALL_CTES + f"""
,
ids AS (
  SELECT sku_id, create_ms AS ts, order_id, NULL::BIGINT AS paid_order_id, NULL::BIGINT AS refund_order_id FROM wide
  UNION ALL SELECT sku_id, payment_ms, NULL, order_id, NULL FROM pwide
  UNION ALL SELECT sku_id, ts, NULL, NULL, order_id FROM refunds)
SELECT {_window_text('(ts // 5000) * 5000')} AS stt, {_window_text('(ts // 5000) * 5000 + 5000')} AS edt, sku_id,
       count(DISTINCT order_id)::BIGINT AS order_ct, count(DISTINCT paid_order_id)::BIGINT AS paid_order_ct,
       count(DISTINCT refund_order_id)::BIGINT AS refund_order_ct
FROM ids GROUP BY ALL
"""

PRODUCT_STATS = "WITH " + ALL_CTES + f""",
agg AS (
  SELECT (ts // 5000) * 5000 AS w, sku_id, sum(display_ct)::BIGINT AS display_ct, sum(click_ct)::BIGINT AS click_ct,
         sum(favor_ct)::BIGINT AS favor_ct, sum(cart_ct)::BIGINT AS cart_ct,
         sum(order_sku_num)::BIGINT AS order_sku_num, sum(order_amount)::DECIMAL(20,2) AS order_amount,
         sum(payment_amount)::DECIMAL(20,2) AS payment_amount, sum(refund_amount)::DECIMAL(20,2) AS refund_amount,
         sum(comment_ct)::BIGINT AS comment_ct, sum(good_comment_ct)::BIGINT AS good_comment_ct,
         count(DISTINCT order_id)::BIGINT AS order_ct, count(DISTINCT paid_order_id)::BIGINT AS paid_order_ct,
         count(DISTINCT refund_order_id)::BIGINT AS refund_order_ct
  FROM units GROUP BY ALL)
SELECT {_window_text('w')} AS stt, {_window_text('w + 5000')} AS edt, agg.sku_id, flat.sku_name,
       flat.price AS sku_price, flat.spu_id, flat.spu_name, flat.tm_id, flat.tm_name, flat.category3_id,
       flat.category3_name, display_ct, click_ct, favor_ct, cart_ct, order_sku_num, order_amount, payment_amount,
       refund_amount, comment_ct, good_comment_ct, order_ct, paid_order_ct, refund_order_ct
FROM agg LEFT JOIN flat ON agg.sku_id = flat.sku_id
"""

ACTIVE_PRODUCTS = f"""
SELECT stt, edt, sku_id, sku_name, click_ct, order_ct, cart_ct FROM ({PRODUCT_STATS})
WHERE click_ct > 0 OR order_ct > 0 OR cart_ct > 0
"""

UNPIVOT_COUNTS = f"""
WITH ps AS ({PRODUCT_STATS})
SELECT stt, edt, sku_id, 'click' AS source, click_ct AS ct FROM ps WHERE click_ct > 0
UNION ALL SELECT stt, edt, sku_id, 'order', order_ct FROM ps WHERE order_ct > 0
UNION ALL SELECT stt, edt, sku_id, 'cart', cart_ct FROM ps WHERE cart_ct > 0
"""

PRODUCT_ORDERS = "WITH " + FULL_WIDE_CTES + """
SELECT detail_id, order_id, sku_id, coalesce(sku_num, 0) AS order_sku_num,
       coalesce(split_total_amount, 0)::DECIMAL(20,2) AS order_amount, create_ms AS ts FROM wide
"""

PRODUCT_PAYMENTS = "WITH " + FULL_WIDE_CTES + """
SELECT payment_id, detail_id, order_id, sku_id, coalesce(split_total_amount, 0)::DECIMAL(20,2) AS payment_amount,
       payment_ms AS ts FROM pwide
"""

SKU_DIMENSION_FLAT = "WITH " + FULL_WIDE_CTES + "SELECT * FROM flat"

ENRICH_USER_AGE = "WITH " + FULL_WIDE_CTES + """
SELECT o.id AS order_id, o.user_id, usr.gender AS user_gender,
       CAST(trunc(datediff('day', CASE WHEN regexp_full_match(usr.birthday, '\\d{4}-\\d{2}-\\d{2}')
                                   THEN try_cast(usr.birthday AS DATE) END, DATE '2024-03-11') / 365) AS INTEGER)
         AS user_age
FROM (SELECT DISTINCT id, user_id FROM order_info) o LEFT JOIN usr ON CAST(o.user_id AS VARCHAR) = usr.pk
"""

ENRICH_SKU = "WITH " + FULL_WIDE_CTES + """
SELECT d.id AS detail_id, d.sku_id, CASE WHEN flat.sku_id IS NULL THEN d.sku_name ELSE flat.sku_name END AS sku_name,
       flat.spu_id, flat.tm_id, flat.category3_id, flat.spu_name, flat.tm_name, flat.category3_name
FROM (SELECT DISTINCT id, sku_id, sku_name FROM order_detail) d LEFT JOIN flat ON d.sku_id = flat.sku_id
"""

PRUNE_PAYLOAD_COLUMNS = "WITH " + ROUTING_CTES + """
SELECT seq, sink_table,
       list_sort(list_distinct(list_filter(json_keys(data), lambda k: contains(sink_columns, k)))) AS kept_fields,
       list_sort(list_distinct(list_filter(json_keys(data),
                 lambda k: list_contains(list_transform(string_split(sink_columns, ','), lambda c: trim(c)), k))))
         AS exact_fields
FROM routed
"""

RAW_LOG_ARCHIVE = "SELECT \"offset\", strftime(recv_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, line FROM log_lines"

TYPED_PAGE_VIEW = f"""
SELECT seq, common.mid AS mid, common.uid AS uid, common.ch AS ch, common.vc AS vc, common.ar AS ar,
       common.is_new AS is_new, page.page_id AS page_id, page.last_page_id AS last_page_id, page.item AS item,
       page.item_type AS item_type, page.during_time AS during_time, ts, epoch_ms(ts) AS et
FROM {PAGE_EVENTS}
"""

DWD_LOG_SPLIT = f"""
WITH flagged AS (
  SELECT *, CASE WHEN common.mid IS NOT NULL
                  AND row_number() OVER (PARTITION BY common.mid ORDER BY ts, seq) = 1 THEN '1' ELSE '0' END AS is_new
  FROM app_log),
shown AS (SELECT *, unnest(displays) AS d, generate_subscripts(displays, 1) AS p
          FROM flagged WHERE start IS NULL AND displays IS NOT NULL)
SELECT 'start' AS kind, seq, 0 AS pos, common.mid AS mid, ts, is_new, page.page_id AS page_id,
       page.last_page_id AS last_page_id, page.item AS item, page.item_type AS item_type,
       NULL::VARCHAR AS display_type, NULL::BIGINT AS pos_id FROM flagged WHERE start IS NOT NULL
UNION ALL
SELECT 'page', seq, 0, common.mid, ts, is_new, page.page_id, page.last_page_id, page.item, page.item_type, NULL, NULL
FROM flagged WHERE start IS NULL AND page IS NOT NULL
UNION ALL
SELECT 'display', seq, p, common.mid, ts, is_new, page.page_id, page.last_page_id, coalesce(page.item, d.item),
       coalesce(page.item_type, d.item_type), d.display_type, d.pos_id
FROM shown WHERE d IS NOT NULL
"""

# ---------------------------------------------------------------- analyses and checks

SESSION_SUMMARY = f"""
WITH views AS (
  SELECT common.mid AS mid, ts, seq, page.page_id AS page_id, coalesce(page.during_time, 0) AS during,
         sum(CASE WHEN coalesce(page.last_page_id, '') = '' THEN 1 ELSE 0 END) OVER (PARTITION BY common.mid ORDER BY ts, seq) AS n
  FROM {PAGE_EVENTS} WHERE common.mid IS NOT NULL)
SELECT first(seq ORDER BY ts, seq) AS session_seq, mid, n > 0 AS has_entry, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS pages, first(page_id ORDER BY ts, seq) AS landing_page, last(page_id ORDER BY ts, seq) AS exit_page,
       sum(during) AS during_ms
FROM views GROUP BY mid, n
"""

_WHOLE = "CASE WHEN regexp_full_match({0}, '[0-9]+') THEN try_cast({0} AS BIGINT) END"

IMPRESSION_CLICKS = f"""
WITH views AS (
  SELECT common.mid AS mid, ts, seq, CASE WHEN page.page_id = 'good_detail' AND page.item_type = 'sku_id'
                                         THEN {_WHOLE.format("page.item")} END AS sku_id
  FROM {PAGE_EVENTS}),
shown AS (
  SELECT mid, ts, {_WHOLE.format("d.item")} AS sku_id
  FROM (SELECT common.mid AS mid, ts, unnest(displays) AS d FROM app_log WHERE start IS NULL)
  WHERE d.item_type = 'sku_id'),
followed AS (
  SELECT *, (SELECT min({{'ts': v.ts, 'seq': v.seq, 'sku_id': v.sku_id}}) FROM views v WHERE v.mid = shown.mid AND v.ts > shown.ts) AS next
  FROM shown WHERE sku_id IS NOT NULL)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, sku_id, count(*) AS display_ct, count(*) FILTER (next.sku_id = sku_id) AS click_ct
FROM followed GROUP BY ALL
"""

VISITOR_RETENTION = f"""
WITH visits AS ({DAILY_UNIQUE_VISITOR}),
cohorts AS (SELECT mid, min(dt) AS cohort_day, first(ch ORDER BY dt) AS ch FROM visits GROUP BY mid),
sizes AS (SELECT cohort_day, ch, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT c.cohort_day, c.ch, CAST(v.dt - c.cohort_day AS INT) AS day_offset, count(*) AS devices, max(s.cohort_size) AS cohort_size
FROM visits v JOIN cohorts c USING (mid) JOIN sizes s ON s.cohort_day = c.cohort_day AND s.ch IS NOT DISTINCT FROM c.ch
GROUP BY ALL
"""

PURCHASE_FUNNEL = "WITH " + FACTS_CTES + f""",
o AS (SELECT DISTINCT id, user_id, CAST(epoch_ms({_text_ms('create_time')}) AS DATE) AS day FROM order_info),
carts AS (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS day, try_cast(json_extract_string(data, '$.user_id') AS BIGINT) AS uid
          FROM measured WHERE source_table = 'cart_info' AND sku_id IS NOT NULL AND ts IS NOT NULL),
paid AS (SELECT DISTINCT CAST(epoch_ms({_text_ms('p.create_time')}) AS DATE) AS day, o.user_id AS uid
         FROM payment_info p JOIN o ON p.order_id = o.id),
seen AS (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS day, {_WHOLE.format("common.uid")} AS uid
         FROM {PAGE_EVENTS} WHERE page.page_id = 'good_detail'),
steps AS (SELECT day, (day, uid) IN (SELECT (day, uid) FROM carts) AS c, (day, uid) IN (SELECT (day, user_id) FROM o) AS b,
                 (day, uid) IN (SELECT (day, uid) FROM paid) AS p FROM seen WHERE uid IS NOT NULL)
SELECT day, count(*) AS viewers, count(*) FILTER (c) AS carters, count(*) FILTER (c AND b) AS buyers,
       count(*) FILTER (c AND b AND p) AS payers FROM steps GROUP BY day
"""

_LINES = f"""
o AS (SELECT DISTINCT id, total_amount, create_time, {_text_ms('create_time')} AS ms FROM order_info),
d AS (SELECT DISTINCT *, {_text_ms('create_time')} AS ms FROM order_detail)"""

ORDER_WIDE_REJECTS = f"""
WITH {_LINES}
SELECT d.id AS detail_id, d.order_id, d.sku_id, d.split_total_amount, d.create_time, o.create_time AS order_create_time,
       CASE WHEN d.ms IS NULL THEN 'line_time' WHEN o.id IS NULL THEN 'no_order' WHEN o.ms IS NULL THEN 'order_time'
            ELSE 'interval' END AS reason
FROM d LEFT JOIN o ON d.order_id = o.id WHERE NOT coalesce(abs(d.ms - o.ms) <= 10000, false)
"""

PAYMENT_WIDE_UNMATCHED = f"""
WITH {_LINES},
p AS (SELECT DISTINCT *, {_text_ms('create_time')} AS ms FROM payment_info),
w AS (SELECT DISTINCT o.id, o.ms FROM o JOIN d ON d.order_id = o.id AND abs(d.ms - o.ms) <= 10000)
SELECT p.id AS payment_id, order_id, total_amount, create_time,
       CASE WHEN p.ms IS NULL THEN 'payment_time' WHEN w.id IS NULL THEN 'no_order' ELSE 'interval' END AS reason,
       CAST((p.ms - w.ms) // 1000 AS BIGINT) AS delay_s
FROM p LEFT JOIN w ON p.order_id = w.id WHERE NOT coalesce(w.ms BETWEEN p.ms - 2700000 AND p.ms + 10000, false)
"""

PAYMENT_RECONCILIATION = "WITH " + ALL_CTES + """,
due AS (SELECT DISTINCT id AS order_id, total_amount FROM order_info),
paid AS (SELECT order_id, count(*) AS n, sum(total_amount) AS amount FROM (SELECT DISTINCT * FROM payment_info) GROUP BY order_id),
back AS (SELECT order_id, sum(refund_amount) AS amount FROM refunds GROUP BY order_id),
ids AS (SELECT order_id FROM due UNION SELECT order_id FROM paid UNION SELECT order_id FROM back)
SELECT order_id, due.total_amount AS order_amount, coalesce(paid.n, 0) AS payments, coalesce(paid.amount, 0) AS paid_amount,
       coalesce(back.amount, 0) AS refund_amount,
       CASE WHEN due.total_amount IS NULL THEN 'no_order' WHEN paid.n IS NULL THEN 'unpaid'
            WHEN paid.amount < due.total_amount THEN 'underpaid' WHEN paid.amount > due.total_amount THEN 'overpaid' ELSE 'paid' END AS state
FROM ids LEFT JOIN due USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN back USING (order_id) WHERE order_id IS NOT NULL
"""

ORDER_PRICE_AUDIT = "WITH " + DIM_CTES + f""",
{_LINES.strip()},
priced AS (
  SELECT d.*, try_cast(json_extract_string(k.data, '$.price') AS DECIMAL(20,2)) AS price_in_force,
         row_number() OVER (PARTITION BY d.id ORDER BY k.seq DESC) AS rn
  FROM d JOIN keyed k ON k.sink_table = 'dim_sku_info' AND k.pk = CAST(d.sku_id AS VARCHAR) AND k.ts * 1000 <= d.ms)
SELECT id AS detail_id, order_id, sku_id, create_time, order_price, price_in_force, order_price - price_in_force AS difference
FROM priced WHERE rn = 1 AND order_price <> price_in_force
"""

SKU_AFFINITY = """
WITH held AS (SELECT DISTINCT order_id, sku_id FROM order_detail),
popular AS (SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id),
pairs AS (SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL)
SELECT sku_a, sku_b, orders, orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (x.n * y.n) AS lift
FROM pairs JOIN popular x ON x.sku_id = sku_a JOIN popular y ON y.sku_id = sku_b
"""

# Query name -> reference SQL.
def _sales(*dimensions: str) -> str:
    """The rows of one level of the sales cube."""
    columns = {"province": ("province_id", "province_name"), "category": ("category3_id", "category3_name"), "brand": ("tm_id", "tm_name")}
    shown = ", ".join(c if name in dimensions else f"NULL AS {c}" for name, pair in columns.items() for c in pair)
    keys = ", ".join(["create_date", *[c for name in dimensions for c in columns[name]]])
    return (f"SELECT CAST(create_date AS DATE) AS day, '{','.join(dimensions) or 'all'}' AS level, {shown}, count(DISTINCT order_id) AS orders, "
            f"count(DISTINCT user_id) AS buyers, coalesce(sum(split_total_amount), 0) AS amount FROM order_wide GROUP BY {keys}")


SALES_LEVELS = [(), ("province",), ("category",), ("brand",), ("province", "category"), ("province", "brand"), ("category", "brand"),
                ("province", "category", "brand")]
SALES_CUBE = f"WITH order_wide AS ({ORDER_WIDE}) " + " UNION ALL ".join(_sales(*level) for level in SALES_LEVELS)

ORDER_ATTRIBUTION = f"""
WITH o AS (SELECT DISTINCT id, user_id, {_text_ms("create_time")} AS ms FROM order_info),
d AS (SELECT DISTINCT id, order_id, sku_id, split_total_amount, {_text_ms("create_time")} AS ms FROM order_detail),
lines AS (SELECT d.id AS detail_id, order_id, sku_id, user_id, split_total_amount, o.ms
          FROM d JOIN o ON d.order_id = o.id AND d.ms BETWEEN o.ms - 10000 AND o.ms + 10000),
views AS (SELECT seq, ts, try_cast(common.uid AS BIGINT) AS uid, try_cast(page.item AS BIGINT) AS item, page.source_type AS source_type, common.ch AS ch
          FROM {PAGE_EVENTS} WHERE page.page_id = 'good_detail' AND page.item_type = 'sku_id'
            AND regexp_full_match(page.item, '[0-9]+') AND regexp_full_match(common.uid, '[0-9]+'))
SELECT detail_id, order_id, sku_id, user_id, split_total_amount, seq AS view_seq, ts AS view_ts, source_type, ch
FROM lines LEFT JOIN views ON item = sku_id AND uid = user_id AND ts <= ms
QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY ts DESC, seq) = 1
"""

RELEASE_HEALTH = """
WITH e AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, common.vc AS vc, common.mid AS mid, start, err FROM app_log),
codes AS (SELECT day, vc, err.error_code AS code, row_number() OVER (PARTITION BY day, vc ORDER BY count(*) DESC, err.error_code) AS place
          FROM e WHERE err.error_code IS NOT NULL GROUP BY day, vc, err.error_code)
SELECT e.day, e.vc, count(DISTINCT mid) AS devices, count(start) AS starts,
       quantile_disc(start.loading_time, 0.5) AS load_p50_ms, quantile_disc(start.loading_time, 0.95) AS load_p95_ms,
       count(err) AS errors, count(DISTINCT CASE WHEN err IS NOT NULL THEN mid END) AS error_devices, any_value(code) AS top_error_code
FROM e LEFT JOIN codes ON codes.day = e.day AND codes.vc IS NOT DISTINCT FROM e.vc AND place = 1
GROUP BY e.day, e.vc
"""

BY_QUERY = {
    "repair_is_new": REPAIR_IS_NEW,
    "session_entries": SESSION_ENTRIES,
    "search_terms": SEARCH_TERMS,
    "product_clicks": PRODUCT_CLICKS,
    "explode_displays": EXPLODE_DISPLAYS,
    "daily_unique_visitor_job": DAILY_UNIQUE_VISITOR,
    "user_jump_detail_job": USER_JUMP_DETAIL,
    "user_jump_timeout_only_job": USER_JUMP_TIMEOUT_ONLY,
    "late_log_events": LATE_LOG_EVENTS,
    "visitor_stats_job": VISITOR_STATS,
    "current_routing_rules": CURRENT_ROUTING_RULES,
    "clean_cdc": CLEAN_CDC,
    "route_cdc": ROUTE_CDC,
    "cdc_unmatched_records": CDC_UNMATCHED,
    "split_by_sink": SPLIT_BY_SINK,
    "dim_upsert_job": DIM_UPSERT,
    "parse_order_times": PARSE_ORDER_TIMES,
    "order_detail_join": ORDER_DETAIL_JOIN,
    "enrich_province": ENRICH_PROVINCE,
    "province_stats_job": PROVINCE_STATS,
    "product_favorites": PRODUCT_FAVORITES,
    "product_carts": PRODUCT_CARTS,
    "product_refunds": PRODUCT_REFUNDS,
    "product_comments": PRODUCT_COMMENTS,
    "product_displays": PRODUCT_DISPLAYS,
    "order_wide_job": ORDER_WIDE,
    "payment_wide_job": PAYMENT_WIDE,
    "distinct_order_counts": DISTINCT_ORDER_COUNTS,
    "product_stats_job": PRODUCT_STATS,
    "active_products": ACTIVE_PRODUCTS,
    "unpivot_counts": UNPIVOT_COUNTS,
    "product_orders": PRODUCT_ORDERS,
    "product_payments": PRODUCT_PAYMENTS,
    "sku_dimension_flat": SKU_DIMENSION_FLAT,
    "enrich_user_age": ENRICH_USER_AGE,
    "enrich_sku": ENRICH_SKU,
    "prune_payload_columns": PRUNE_PAYLOAD_COLUMNS,
    "raw_log_archive": RAW_LOG_ARCHIVE,
    "typed_page_view": TYPED_PAGE_VIEW,
    "dwd_log_split_job": DWD_LOG_SPLIT,
    "session_summary_job": SESSION_SUMMARY,
    "impression_click_job": IMPRESSION_CLICKS,
    "visitor_retention_job": VISITOR_RETENTION,
    "purchase_funnel_job": PURCHASE_FUNNEL,
    "order_wide_rejects": ORDER_WIDE_REJECTS,
    "payment_wide_unmatched": PAYMENT_WIDE_UNMATCHED,
    "payment_reconciliation_job": PAYMENT_RECONCILIATION,
    "order_price_audit_job": ORDER_PRICE_AUDIT,
    "sku_affinity_job": SKU_AFFINITY,
    "sales_cube_job": SALES_CUBE,
    "order_attribution_job": ORDER_ATTRIBUTION,
    "release_health_job": RELEASE_HEALTH,
}

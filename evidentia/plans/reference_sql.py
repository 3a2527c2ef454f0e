"""Reference SQL of the named jobs, for checking them on an independent engine.

Each constant states in plain SQL (DuckDB dialect, tables registered as views
under their names) what one job returns, written directly from the job's
definition rather than from its Spark code.  Tests run both and compare.
Jobs whose result is approximate, iterative or random have no entry.
"""

from __future__ import annotations

# Cleaned trials: latest receipt per trial, arm trimmed and lower-cased,
# planned arms only, with the experiment prior (null fields mean 1).
TRIAL_CTES = r"""
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY received_ts DESC) AS rn FROM trials
    ) WHERE rn = 1
),
plan AS (
    SELECT experiment_id, unnest(arms) AS arm, unnest(arm_weights) AS weight,
           generate_subscripts(arms, 1) AS arm_pos, len(arms) AS k,
           coalesce(prior.a, 1.0) AS pa, coalesce(prior.b, 1.0) AS pb
    FROM experiments
),
t AS (
    SELECT l.* REPLACE (lower(regexp_replace(l.arm, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS arm), p.pa, p.pb
    FROM latest l JOIN plan p
      ON p.experiment_id = l.experiment_id
     AND p.arm = lower(regexp_replace(l.arm, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
)
"""

CONVERSION_EVIDENCE = TRIAL_CTES + """
SELECT experiment_id, arm, 'bernoulli' AS model, count(*)::BIGINT AS n,
       lgamma(1 + sum(converted)::DOUBLE) + lgamma(1 + count(*) - sum(converted)::DOUBLE) - lgamma(2 + count(*)) AS log_evidence
FROM t WHERE converted IN (0, 1)
GROUP BY experiment_id, arm
"""

CHANNEL_CATEGORICAL_EVIDENCE = TRIAL_CTES + """
, c AS (
    SELECT experiment_id, arm, lower(regexp_replace(channel, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS ch, count(*) AS cnt
    FROM t GROUP BY ALL
)
SELECT experiment_id, arm, 'categorical' AS model, sum(cnt)::BIGINT AS n,
       lgamma(5) - lgamma(5 + sum(cnt)::DOUBLE) + sum(lgamma(1 + cnt)) AS log_evidence
FROM c GROUP BY experiment_id, arm
"""

ACTION_COUNT_EVIDENCE = TRIAL_CTES + """
SELECT experiment_id, arm, 'poisson' AS model, count(*)::BIGINT AS n,
       lgamma(1 + sum(n_actions)::DOUBLE) - (1 + sum(n_actions)::DOUBLE) * ln(1 + count(*)) - sum(lgamma(n_actions + 1)) AS log_evidence
FROM t WHERE n_actions IS NOT NULL AND n_actions >= 0
GROUP BY experiment_id, arm
"""

SPEND_EXPONENTIAL_EVIDENCE = TRIAL_CTES + """
SELECT experiment_id, arm, 'exponential' AS model, count(*)::BIGINT AS n,
       lgamma(1 + count(*)) - (1 + count(*)) * ln(1 + sum(spend)) AS log_evidence
FROM t WHERE converted = 1 AND isfinite(spend) AND spend >= 0
GROUP BY experiment_id, arm
"""

CONVERSION_POOLING_TEST = TRIAL_CTES + """
, a AS (
    SELECT experiment_id, count(*) AS n, sum(converted)::DOUBLE AS s FROM t WHERE converted IN (0, 1) GROUP BY experiment_id, arm
)
SELECT experiment_id, sum(n)::BIGINT AS n, count(*)::INTEGER AS n_arms,
       sum(lgamma(1 + s) + lgamma(1 + n - s) - lgamma(2 + n))
       - (lgamma(1 + sum(s)) + lgamma(1 + sum(n) - sum(s)) - lgamma(2 + sum(n))) AS log_bf_differ
FROM a GROUP BY experiment_id
"""

ACTION_COUNT_POOLING_TEST = TRIAL_CTES + """
, a AS (
    SELECT experiment_id, arm, count(*) AS n, sum(n_actions)::DOUBLE AS s, sum(lgamma(n_actions + 1)) AS lf
    FROM t WHERE n_actions IS NOT NULL AND n_actions >= 0 GROUP BY ALL
)
SELECT experiment_id, sum(n)::BIGINT AS n, count(*)::INTEGER AS n_arms,
       sum(lgamma(1 + s) - (1 + s) * ln(1 + n) - lf)
       - (lgamma(1 + sum(s)) - (1 + sum(s)) * ln(1 + sum(n)) - sum(lf)) AS log_bf_differ
FROM a GROUP BY experiment_id
"""

SPEND_POOLING_TEST = TRIAL_CTES + """
, a AS (
    SELECT experiment_id, arm, count(*) AS n, sum(spend) AS s
    FROM t WHERE converted = 1 AND isfinite(spend) AND spend >= 0 GROUP BY ALL
)
SELECT experiment_id, sum(n)::BIGINT AS n, count(*)::INTEGER AS n_arms,
       sum(lgamma(1 + n) - (1 + n) * ln(1 + s)) - (lgamma(1 + sum(n)) - (1 + sum(n)) * ln(1 + sum(s))) AS log_bf_differ
FROM a GROUP BY experiment_id
"""

REVENUE_POOLING_TEST = TRIAL_CTES + """
, x AS (SELECT experiment_id, arm, spend, CASE WHEN spend > 0 THEN ln(spend) END AS l FROM t WHERE isfinite(spend) AND spend >= 0),
g AS (
    SELECT experiment_id, arm, count(*) AS n, count(l) AS p, coalesce(avg(l), 0) AS m, coalesce(var_pop(l), 0) AS v
    FROM x GROUP BY GROUPING SETS ((experiment_id, arm), (experiment_id))
),
e AS (
    SELECT *, lgamma(1 + p) + lgamma(1 + n - p) - lgamma(2 + n) AS share,
           lgamma(1 + p / 2) - (1 + p / 2) * ln(1 + p * v / 2 + p * m * m / (2 * (1 + p))) - p * ln(2 * pi()) / 2 - ln(1 + p) / 2 AS amount
    FROM g
),
b AS (
    SELECT experiment_id, max(n)::BIGINT AS n, max(p)::BIGINT AS n_paying,
           sum(CASE WHEN arm IS NULL THEN -share ELSE share END) AS log_bf_share,
           sum(CASE WHEN arm IS NULL THEN -amount ELSE amount END) AS log_bf_amount
    FROM e GROUP BY experiment_id
)
SELECT *, log_bf_share + log_bf_amount AS log_bf_differ FROM b
"""

COVARIATE_BALANCE_CHECK = TRIAL_CTES + r"""
, long AS (
    SELECT experiment_id, arm, attribute, lower(regexp_replace(value, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS value
    FROM (SELECT experiment_id, arm, device, channel, country, segment FROM t)
    UNPIVOT (value FOR attribute IN (device, channel, country, segment))
),
k AS (SELECT attribute, count(DISTINCT value) AS k FROM long GROUP BY attribute),
c AS (
    SELECT experiment_id, attribute, arm, value, count(*) AS c
    FROM long GROUP BY GROUPING SETS ((experiment_id, attribute, arm, value), (experiment_id, attribute, value))
),
d AS (
    SELECT experiment_id, attribute, arm, sum(c) AS n, lgamma(any_value(k)) - lgamma(any_value(k) + sum(c)) + sum(lgamma(1 + c)) AS d
    FROM c JOIN k USING (attribute) GROUP BY experiment_id, attribute, arm
),
b AS (
    SELECT experiment_id, attribute, max(n)::BIGINT AS n, count(arm)::INTEGER AS n_arms,
           sum(CASE WHEN arm IS NULL THEN -d ELSE d END) AS log_bf_differ
    FROM d GROUP BY experiment_id, attribute
)
SELECT *, CASE WHEN log_bf_differ < -700 THEN 0 ELSE 1 / (1 + exp(-log_bf_differ)) END AS p_differ FROM b
"""

EXPERIMENT_READOUT = TRIAL_CTES + """
, a AS (
    SELECT experiment_id, arm, any_value(pa) AS pa, any_value(pb) AS pb, count(*) AS n, sum(converted)::DOUBLE AS s
    FROM t WHERE converted IN (0, 1) GROUP BY experiment_id, arm
),
e AS (
    SELECT *, lgamma(pa + s) + lgamma(pb + n - s) - lgamma(pa + pb + n) - lgamma(pa) - lgamma(pb) + lgamma(pa + pb) AS ev,
           sum(n) OVER w AS n_all, sum(s) OVER w AS s_all
    FROM a WINDOW w AS (PARTITION BY experiment_id)
),
b AS (
    SELECT *, sum(ev) OVER (PARTITION BY experiment_id)
              - (lgamma(pa + s_all) + lgamma(pb + n_all - s_all) - lgamma(pa + pb + n_all) - lgamma(pa) - lgamma(pb) + lgamma(pa + pb)) AS bf
    FROM e
)
SELECT experiment_id, arm, n::BIGINT AS n, s::BIGINT AS conversions, ev AS log_evidence, bf AS log_bf_differ,
       1 / (1 + exp(-bf)) AS p_differ
FROM b
"""

SPEND_FAMILY_SELECTION = TRIAL_CTES + """
, a AS (
    SELECT experiment_id, arm, count(*) AS n, sum(spend) AS s, avg(spend) AS m, var_pop(spend) AS v
    FROM t WHERE converted = 1 AND isfinite(spend) AND spend >= 0 GROUP BY ALL
),
ev AS (
    SELECT experiment_id, arm, 'exponential' AS model, n, lgamma(1 + n) - (1 + n) * ln(1 + s) AS le FROM a
    UNION ALL
    SELECT experiment_id, arm, 'normal', n,
           lgamma(1 + n / 2) - (1 + n / 2) * ln(1 + n * v / 2 + n * m * m / (2 * (1 + n)))
           - n * ln(2 * pi()) / 2 + ln(1 / (1 + n)) / 2
    FROM a
)
SELECT experiment_id, arm, model, n::BIGINT AS n, le AS log_evidence, le - mx AS log_bf,
       exp(le - mx) / sum(exp(le - mx)) OVER w AS posterior,
       row_number() OVER (PARTITION BY experiment_id, arm ORDER BY le DESC, model)::INTEGER AS rank
FROM (SELECT *, max(le) OVER (PARTITION BY experiment_id, arm) AS mx FROM ev) WINDOW w AS (PARTITION BY experiment_id, arm)
"""

SEGMENT_HETEROGENEITY = TRIAL_CTES + """
, a AS (
    SELECT experiment_id, arm, segment, count(*) AS n, sum(converted)::DOUBLE AS s
    FROM t WHERE converted IN (0, 1) GROUP BY ALL
)
SELECT experiment_id, arm, sum(n)::BIGINT AS n, count(*)::INTEGER AS n_segments,
       sum(lgamma(1 + s) + lgamma(1 + n - s) - lgamma(2 + n))
       - (lgamma(1 + sum(s)) + lgamma(1 + sum(n) - sum(s)) - lgamma(2 + sum(n))) AS log_bf
FROM a GROUP BY experiment_id, arm
"""

DEVICE_CONVERSION_INDEPENDENCE = TRIAL_CTES + """
, u AS (
    SELECT experiment_id, lower(regexp_replace(device, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS dev, converted
    FROM t WHERE device IS NOT NULL AND converted IN (0, 1)
),
cells AS (SELECT experiment_id, dev, converted, count(*) AS c FROM u GROUP BY ALL),
rows_ AS (SELECT experiment_id, dev, sum(c) AS c FROM cells GROUP BY ALL),
cols AS (SELECT experiment_id, converted, sum(c) AS c FROM cells GROUP BY ALL),
g AS (
    SELECT experiment_id, sum(c) AS n, sum(lgamma(1 + c)) AS cell_terms FROM cells GROUP BY ALL
),
r AS (SELECT experiment_id, count(*) AS r FROM rows_ GROUP BY ALL),
rt AS (SELECT experiment_id, sum(lgamma(2 + c) - lgamma(2)) AS row_terms FROM rows_ GROUP BY ALL),
ct AS (
    SELECT cols.experiment_id, sum(lgamma(r.r + c) - lgamma(r.r)) AS col_terms
    FROM cols JOIN r USING (experiment_id) GROUP BY ALL
)
SELECT g.experiment_id, g.n::BIGINT AS n, r.r::INTEGER AS n_devices,
       (lgamma(2 * r.r) - lgamma(2 * r.r + g.n) + g.cell_terms)
       - (lgamma(2 * r.r) - lgamma(2 * r.r + g.n) + rt.row_terms)
       - (lgamma(2 * r.r) - lgamma(2 * r.r + g.n) + ct.col_terms) AS log_bf
FROM g JOIN r USING (experiment_id) JOIN rt USING (experiment_id) JOIN ct USING (experiment_id)
"""

PRIOR_SENSITIVITY_GRID = TRIAL_CTES + """
, a AS (
    SELECT experiment_id, arm, count(*) AS n, sum(converted)::DOUBLE AS s FROM t WHERE converted IN (0, 1) GROUP BY ALL
),
grid AS (SELECT x.a AS ga, y.b AS gb FROM (VALUES (0.5), (1.0), (2.0)) x(a), (VALUES (0.5), (1.0), (2.0)) y(b))
SELECT experiment_id, ga AS a, gb AS b, sum(n)::BIGINT AS n,
       sum(lgamma(ga + s) + lgamma(gb + n - s) - lgamma(ga + gb + n) - lgamma(ga) - lgamma(gb) + lgamma(ga + gb))
       - (lgamma(ga + sum(s)) + lgamma(gb + sum(n) - sum(s)) - lgamma(ga + gb + sum(n)) - lgamma(ga) - lgamma(gb) + lgamma(ga + gb))
         AS log_bf_differ
FROM a, grid GROUP BY experiment_id, ga, gb
"""

SAMPLE_RATIO_MISMATCH = TRIAL_CTES + """
, c AS (SELECT experiment_id, arm, count(*) AS c FROM t GROUP BY ALL),
f AS (
    SELECT p.experiment_id, p.arm_pos, p.weight, p.k, coalesce(c.c, 0) AS c
    FROM plan p LEFT JOIN c ON c.experiment_id = p.experiment_id AND c.arm = p.arm
),
g AS (
    SELECT experiment_id, sum(c) AS n, any_value(k) AS k, sum(lgamma(1 + c)) AS lgc, sum(c * ln(weight)) AS cw,
           list(c ORDER BY arm_pos) AS counts
    FROM f GROUP BY experiment_id
)
SELECT experiment_id, n::BIGINT AS n, k::INTEGER AS n_arms,
       list_transform(counts, lambda x: x / n) AS observed,
       lgamma(k) - lgamma(k + n) + lgc - cw AS log_bf_mismatch,
       1 / (1 + exp(-(lgamma(k) - lgamma(k + n) + lgc - cw))) AS p_mismatch
FROM g WHERE n >= 1
"""

LATE_ARRIVAL_PROFILE = """
SELECT experiment_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(ts) > 3600000000)::BIGINT AS late_1h,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(ts) > 86400000000)::BIGINT AS late_1d,
       floor(max(epoch_us(received_ts) - epoch_us(ts)) / 1000000)::BIGINT AS max_delay_s
FROM trials GROUP BY ALL
"""

SNAPSHOT_SUFFICIENT_STATS = TRIAL_CTES + """
, v AS (
    SELECT experiment_id, arm,
           CASE WHEN converted IN (0, 1) THEN converted END AS conv,
           CASE WHEN n_actions >= 0 THEN n_actions END AS act,
           CASE WHEN isfinite(spend) AND spend >= 0 THEN spend END AS sp
    FROM t
)
SELECT experiment_id, arm, count(conv)::BIGINT AS n_conv, coalesce(sum(conv), 0)::BIGINT AS conv_sum,
       count(act)::BIGINT AS n_act, coalesce(sum(act), 0)::BIGINT AS act_sum,
       coalesce(sum(lgamma(act + 1)), 0.0) AS act_logfact,
       count(sp)::BIGINT AS n_spend, coalesce(sum(sp), 0.0) AS spend_sum, avg(sp) AS spend_mean,
       var_pop(sp) * count(sp) AS spend_m2
FROM v GROUP BY experiment_id, arm
"""

TRIAL_VALIDATION = r"""
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY received_ts DESC) AS rn FROM trials
    ) WHERE rn = 1
),
v AS (
    SELECT l.*, lower(regexp_replace(l.arm, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS clean_arm,
           CASE
             WHEN e.experiment_id IS NULL THEN 'unknown_experiment'
             WHEN l.arm IS NULL OR NOT list_contains(e.arms, lower(regexp_replace(l.arm, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')))
               THEN 'bad_arm'
             WHEN l.converted IS NOT NULL AND l.converted NOT IN (0, 1) THEN 'bad_converted'
             WHEN l.n_actions < 0 THEN 'bad_actions'
             WHEN l.spend IS NOT NULL AND (isnan(l.spend) OR l.spend < 0 OR isinf(l.spend)) THEN 'bad_spend'
           END AS reason
    FROM latest l LEFT JOIN experiments e USING (experiment_id)
)
"""

TRIAL_REJECTS = TRIAL_VALIDATION + """
SELECT trial_id, experiment_id, arm AS raw_arm, reason FROM v WHERE reason IS NOT NULL
"""

INGEST_TRIALS = TRIAL_VALIDATION + """
SELECT trial_id, experiment_id, clean_arm AS arm, unit_id, ts, received_ts, converted, n_actions, spend, device,
       lower(channel) AS channel, country, segment
FROM v WHERE reason IS NULL
"""

CONVERSION_CV_SCORE = TRIAL_CTES + """
, f AS (
    SELECT experiment_id, arm, unit_id % 5 AS fold, count(*) AS n, sum(converted)::DOUBLE AS s
    FROM t WHERE converted IN (0, 1) GROUP BY ALL
),
w AS (SELECT *, sum(n) OVER g AS tn, sum(s) OVER g AS ts_ FROM f WINDOW g AS (PARTITION BY experiment_id, arm))
SELECT experiment_id, arm, any_value(tn)::BIGINT AS n, count(*)::INTEGER AS n_folds,
       sum((lgamma(1 + ts_) + lgamma(1 + tn - ts_) - lgamma(2 + tn))
           - (lgamma(1 + ts_ - s) + lgamma(1 + (tn - n) - (ts_ - s)) - lgamma(2 + tn - n))) AS cv_score
FROM w GROUP BY experiment_id, arm
"""

# Normal evidence (m0 = 0, k0 = 1, a = b = 1) from n rows with sum s and sum of squares q.
_NORMAL_FROM_SUMS = """
CASE WHEN {n} = 0 THEN 0.0 ELSE
  lgamma(1 + {n} / 2) - (1 + {n} / 2) * ln(1 + ({q} - {s} * {s} / {n}) / 2 + {n} * ({s} / {n}) * ({s} / {n}) / (2 * (1 + {n})))
  - {n} * ln(2 * pi()) / 2 + ln(1 / (1 + {n})) / 2
END"""

SPEND_CV_SCORE = TRIAL_CTES + """
, f AS (
    SELECT experiment_id, unit_id % 5 AS fold, count(*) AS n, sum(spend) AS s, sum(spend * spend) AS q
    FROM t WHERE converted = 1 AND isfinite(spend) AND spend >= 0 GROUP BY ALL
),
w AS (SELECT *, sum(n) OVER g AS tn, sum(s) OVER g AS ts_, sum(q) OVER g AS tq FROM f
      WINDOW g AS (PARTITION BY experiment_id))
SELECT experiment_id, 'exponential' AS model, any_value(tn)::BIGINT AS n,
       sum((lgamma(1 + tn) - (1 + tn) * ln(1 + ts_)) - (lgamma(1 + tn - n) - (1 + tn - n) * ln(1 + ts_ - s))) AS cv_score
FROM w GROUP BY experiment_id
UNION ALL
SELECT experiment_id, 'normal', any_value(tn)::BIGINT,
       sum((""" + _NORMAL_FROM_SUMS.format(n="tn", s="ts_", q="tq") + """)
           - (""" + _NORMAL_FROM_SUMS.format(n="(tn - n)", s="(ts_ - s)", q="(tq - q)") + """))
FROM w GROUP BY experiment_id
"""

LOGNORMAL_VS_EXPONENTIAL_SPEND = TRIAL_CTES + """
, a AS (
    SELECT experiment_id, count(*) AS n, sum(spend) AS s, avg(ln(spend)) AS m, var_pop(ln(spend)) AS v, sum(ln(spend)) AS zs
    FROM t WHERE converted = 1 AND isfinite(spend) AND spend > 0 GROUP BY ALL
),
ev AS (
    SELECT experiment_id, 'exponential' AS model, n, lgamma(1 + n) - (1 + n) * ln(1 + s) AS le FROM a
    UNION ALL
    SELECT experiment_id, 'lognormal', n,
           lgamma(1 + n / 2) - (1 + n / 2) * ln(1 + n * v / 2 + n * m * m / (2 * (1 + n)))
           - n * ln(2 * pi()) / 2 + ln(1 / (1 + n)) / 2 - zs
    FROM a
)
SELECT experiment_id, model, n::BIGINT AS n, le AS log_evidence,
       exp(le - mx) / sum(exp(le - mx)) OVER w AS posterior,
       row_number() OVER (PARTITION BY experiment_id ORDER BY le DESC, model)::INTEGER AS rank
FROM (SELECT *, max(le) OVER (PARTITION BY experiment_id) AS mx FROM ev) WINDOW w AS (PARTITION BY experiment_id)
"""

CUMULATIVE_CONVERSION_EVIDENCE = TRIAL_CTES + """
, u AS (SELECT experiment_id, arm, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, converted FROM t WHERE converted IN (0, 1)),
days AS (SELECT DISTINCT experiment_id, day FROM u),
arms AS (
    SELECT d.experiment_id, d.day, u.arm, count(*) AS n, sum(u.converted)::DOUBLE AS s
    FROM days d JOIN u ON u.experiment_id = d.experiment_id AND u.day <= d.day
    GROUP BY d.experiment_id, d.day, u.arm
)
SELECT experiment_id, day, sum(n)::BIGINT AS n_cum, sum(s)::BIGINT AS conversions,
       sum(lgamma(1 + s) + lgamma(1 + n - s) - lgamma(2 + n))
       - (lgamma(1 + sum(s)) + lgamma(1 + sum(n) - sum(s)) - lgamma(2 + sum(n))) AS log_bf_differ
FROM arms GROUP BY experiment_id, day
"""

FIRST_DECISIVE_DAY = "WITH cum AS (" + CUMULATIVE_CONVERSION_EVIDENCE + """),
d AS (
    SELECT experiment_id, min(day) FILTER (WHERE abs(log_bf_differ) >= ln(10)) AS dday, max(day) AS last_day
    FROM cum GROUP BY experiment_id
)
SELECT d.experiment_id, d.dday AS decided_day,
       CASE WHEN d.dday IS NULL THEN NULL WHEN c.log_bf_differ > 0 THEN 'differ' ELSE 'same' END AS decision,
       c.log_bf_differ AS log_bf, c.n_cum AS n_cum
FROM d JOIN cum c ON c.experiment_id = d.experiment_id AND c.day = coalesce(d.dday, d.last_day)
"""

# Single change point: per group and non-empty day bucket the statistics, then
# every split between consecutive non-empty days against no change.
_CHANGE_POINT = """
, pre AS (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY day) AS pos, count(*) OVER (PARTITION BY {keys}) AS nb,
           sum(n) OVER (PARTITION BY {keys} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pn,
           sum(s) OVER (PARTITION BY {keys} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ps,
           sum(q) OVER (PARTITION BY {keys} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pq,
           sum(n) OVER (PARTITION BY {keys}) AS tn, sum(s) OVER (PARTITION BY {keys}) AS ts_, sum(q) OVER (PARTITION BY {keys}) AS tq
    FROM buckets
),
cand AS (
    SELECT {keys}, NULL::DATE AS change_day, {ev_all} AS score, ln(0.5) AS lp FROM pre WHERE pos = 1
    UNION ALL
    SELECT {keys}, day, {ev_pre} + {ev_post}, ln(0.5) - ln(nb - 1) FROM pre WHERE pos > 1
)
SELECT {keys}, change_day, score, exp(score + lp - mu) / sum(exp(score + lp - mu)) OVER w AS posterior
FROM (SELECT *, max(score + lp) OVER (PARTITION BY {keys}) AS mu FROM cand) WINDOW w AS (PARTITION BY {keys})
"""


def _bern(n: str, s: str) -> str:
    return f"(lgamma(1 + {s}) + lgamma(1 + {n} - {s}) - lgamma(2 + {n}))"


def _pois(n: str, s: str, q: str) -> str:
    return f"(lgamma(1 + {s}) - (1 + {s}) * ln(1 + {n}) - {q})"


def _norm(n: str, s: str, q: str) -> str:
    return "(" + _NORMAL_FROM_SUMS.format(n=n, s=s, q=q) + ")"


def _change_point(keys: str, family) -> str:
    return _CHANGE_POINT.format(
        keys=keys,
        ev_all=family("tn", "ts_", "tq"),
        ev_pre=family("pn", "ps", "pq"),
        ev_post=family("(tn - pn)", "(ts_ - ps)", "(tq - pq)"),
    )


CONVERSION_CHANGE_POINT = TRIAL_CTES + """
, buckets AS (
    SELECT experiment_id, arm, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
           sum(converted)::DOUBLE AS s, 0.0 AS q
    FROM t WHERE converted IN (0, 1) GROUP BY ALL
)
""" + _change_point("experiment_id, arm", lambda n, s, q: _bern(n, s))

SPEND_CHANGE_POINT = TRIAL_CTES + """
, buckets AS (
    SELECT experiment_id, arm, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(spend) AS s, 0.0 AS q
    FROM t WHERE converted = 1 AND isfinite(spend) AND spend >= 0 GROUP BY ALL
)
""" + _change_point("experiment_id, arm", lambda n, s, q: f"(lgamma(1 + {n}) - (1 + {n}) * ln(1 + {s}))")

READING_CTES = """
WITH r AS (
    SELECT DISTINCT reading_id, sensor_id, ts, value, pulses FROM readings
    WHERE sensor_id IN (SELECT sensor_id FROM sensors)
),
rv AS (SELECT * FROM r WHERE value IS NOT NULL AND NOT isnan(value))
"""

VALUE_CHANGE_POINT = READING_CTES + """
, buckets AS (
    SELECT sensor_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(value) AS s, sum(value * value) AS q
    FROM rv GROUP BY ALL
)
""" + _change_point("sensor_id", _norm)

PULSE_RATE_CHANGE_POINT = READING_CTES + """
, buckets AS (
    SELECT sensor_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(pulses)::DOUBLE AS s,
           sum(lgamma(pulses + 1)) AS q
    FROM r WHERE pulses IS NOT NULL GROUP BY ALL
)
""" + _change_point("sensor_id", _pois)

EVENT_VALUE_CHANGE_POINT = """
WITH buckets AS (
    SELECT event_type, CAST(ts AS DATE) AS day, count(*) AS n, sum(value) AS s, sum(value * value) AS q
    FROM events WHERE value IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
""" + _change_point("event_type", _norm)

SENSOR_CHANGE_REPORT = "WITH cp AS (" + VALUE_CHANGE_POINT + """),
rv AS (
    SELECT DISTINCT reading_id, sensor_id, ts FROM readings
    WHERE sensor_id IN (SELECT sensor_id FROM sensors) AND value IS NOT NULL AND NOT isnan(value)
),
info AS (
    SELECT sensor_id, count(*) AS n, count(DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS nd FROM rv GROUP BY ALL
),
best AS (
    SELECT sensor_id, change_day, posterior,
           row_number() OVER (PARTITION BY sensor_id ORDER BY posterior DESC, change_day) AS rn
    FROM cp WHERE change_day IS NOT NULL
)
SELECT i.sensor_id, i.n::BIGINT AS n, i.nd::INTEGER AS n_days, 1 - nc.posterior AS p_change,
       b.change_day, b.posterior AS p_day
FROM info i JOIN cp nc ON nc.sensor_id = i.sensor_id AND nc.change_day IS NULL
JOIN best b ON b.sensor_id = i.sensor_id AND b.rn = 1
WHERE i.nd >= 2
"""

READING_NORMAL_EVIDENCE = READING_CTES + """
SELECT sensor_id, 'normal' AS model, count(*)::BIGINT AS n,
       lgamma(1 + count(*) / 2) - (1 + count(*) / 2) * ln(1 + count(*) * var_pop(value) / 2 + count(*) * avg(value) * avg(value) / (2 * (1 + count(*))))
       - count(*) * ln(2 * pi()) / 2 + ln(1 / (1 + count(*))) / 2 AS log_evidence
FROM rv GROUP BY sensor_id
"""

READING_FAMILY_SELECTION = READING_CTES + """
, a AS (SELECT sensor_id, count(*) AS n, sum(value) AS s, avg(value) AS m, var_pop(value) AS v, min(value) AS lo FROM rv GROUP BY ALL),
ev AS (
    SELECT sensor_id, 'exponential' AS model, n, lgamma(1 + n) - (1 + n) * ln(1 + s) AS le FROM a WHERE lo >= 0
    UNION ALL
    SELECT sensor_id, 'normal', n,
           lgamma(1 + n / 2) - (1 + n / 2) * ln(1 + n * v / 2 + n * m * m / (2 * (1 + n))) - n * ln(2 * pi()) / 2 + ln(1 / (1 + n)) / 2
    FROM a
)
SELECT sensor_id, model, n::BIGINT AS n, le AS log_evidence, le - mx AS log_bf,
       exp(le - mx) / sum(exp(le - mx)) OVER w AS posterior,
       row_number() OVER (PARTITION BY sensor_id ORDER BY le DESC, model)::INTEGER AS rank
FROM (SELECT *, max(le) OVER (PARTITION BY sensor_id) AS mx FROM ev) WINDOW w AS (PARTITION BY sensor_id)
"""

PULSE_COUNT_EVIDENCE = READING_CTES + """
SELECT sensor_id, 'poisson' AS model, count(*)::BIGINT AS n, sum(pulses)::BIGINT AS pulses,
       lgamma(1 + sum(pulses)::DOUBLE) - (1 + sum(pulses)::DOUBLE) * ln(1 + count(*)) - sum(lgamma(pulses + 1)) AS log_evidence,
       (1 + sum(pulses)::DOUBLE) / (1 + count(*)) AS rate_mean
FROM r WHERE pulses IS NOT NULL GROUP BY sensor_id
"""

EVIDENCE_MONITOR_WINDOWS = READING_CTES + """
, a AS (
    SELECT sensor_id, to_timestamp(floor(epoch(ts) / 86400) * 86400) AS ws,
           count(*) AS n, sum(value) AS s, avg(value) AS m, var_pop(value) AS v, min(value) AS lo
    FROM rv GROUP BY ALL
),
e AS (
    SELECT *, lgamma(1 + n / 2) - (1 + n / 2) * ln(1 + n * v / 2 + n * m * m / (2 * (1 + n))) - n * ln(2 * pi()) / 2 + ln(1 / (1 + n)) / 2 AS evn,
           CASE WHEN lo >= 0 THEN lgamma(1 + n) - (1 + n) * ln(1 + s) END AS eve
    FROM a
)
SELECT sensor_id, ws AS window_start, ws + INTERVAL 1 DAY AS window_end, n::BIGINT AS n, evn AS ev_normal, eve AS ev_exponential,
       exp(evn - greatest(evn, coalesce(eve, evn))) / (exp(evn - greatest(evn, coalesce(eve, evn))) + coalesce(exp(eve - greatest(evn, coalesce(eve, evn))), 0)) AS p_normal,
       CASE WHEN eve IS NULL OR evn > eve THEN 'normal' ELSE 'exponential' END AS winner
FROM e
"""

EVIDENCE_MONITOR_RUNNING = READING_CTES + """
, a AS (SELECT sensor_id, count(*) AS n, sum(value) AS s, avg(value) AS m, var_pop(value) AS v, min(value) AS lo FROM rv GROUP BY ALL),
e AS (
    SELECT *, lgamma(1 + n / 2) - (1 + n / 2) * ln(1 + n * v / 2 + n * m * m / (2 * (1 + n))) - n * ln(2 * pi()) / 2 + ln(1 / (1 + n)) / 2 AS evn,
           CASE WHEN lo >= 0 THEN lgamma(1 + n) - (1 + n) * ln(1 + s) END AS eve
    FROM a
)
SELECT sensor_id, n::BIGINT AS n, evn AS ev_normal, eve AS ev_exponential,
       exp(evn - greatest(evn, coalesce(eve, evn))) / (exp(evn - greatest(evn, coalesce(eve, evn))) + coalesce(exp(eve - greatest(evn, coalesce(eve, evn))), 0)) AS p_normal,
       CASE WHEN eve IS NULL OR evn > eve THEN 'normal' ELSE 'exponential' END AS winner
FROM e
"""

EVIDENCE_MONITOR_SLIDING = READING_CTES + """
, p AS (SELECT * FROM r WHERE pulses IS NOT NULL),
w AS (
    SELECT p.sensor_id, to_timestamp(floor(epoch(p.ts) / 86400) * 86400) - INTERVAL (k) DAY AS ws, p.pulses
    FROM p, range(0, 7) AS t(k)
)
SELECT sensor_id, ws AS window_start, ws + INTERVAL 7 DAY AS window_end, count(*)::BIGINT AS n, sum(pulses)::BIGINT AS pulses,
       lgamma(1 + sum(pulses)::DOUBLE) - (1 + sum(pulses)::DOUBLE) * ln(1 + count(*)) - sum(lgamma(pulses + 1)) AS log_evidence,
       (1 + sum(pulses)::DOUBLE) / (1 + count(*)) AS rate_mean
FROM w GROUP BY sensor_id, ws
"""

INGEST_READINGS_STREAM = """
SELECT DISTINCT reading_id, sensor_id, ts, received_ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, pulses,
       lower(regexp_replace(quality, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS quality,
       lower(regexp_replace(firmware, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS firmware
FROM readings WHERE sensor_id IN (SELECT sensor_id FROM sensors)
"""

CURRENT_REPORTS = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY study, model ORDER BY reported_ts DESC, report_id DESC) AS rn FROM model_reports
    ) WHERE rn = 1
),
ok AS (SELECT study FROM cur GROUP BY study HAVING min(n) = max(n)),
cmp AS (
    SELECT study, model, n, log_evidence,
           log_evidence + ln(coalesce(prior_weight, 1.0) / sum(coalesce(prior_weight, 1.0)) OVER (PARTITION BY study)) AS u
    FROM cur WHERE study IN (SELECT study FROM ok)
),
compared AS (
    SELECT study, model, n, log_evidence, log_evidence - mle AS log_bf,
           exp(u - mu) / sum(exp(u - mu)) OVER w AS posterior,
           row_number() OVER (PARTITION BY study ORDER BY u DESC, model)::INTEGER AS rank
    FROM (SELECT *, max(u) OVER (PARTITION BY study) AS mu, max(log_evidence) OVER (PARTITION BY study) AS mle FROM cmp)
    WINDOW w AS (PARTITION BY study)
)
"""

COMPARE_REPORTED_MODELS = CURRENT_REPORTS + "SELECT * FROM compared"

UPSERT_MODEL_REPORTS = CURRENT_REPORTS + """
SELECT study, model, report_id, n, log_evidence, coalesce(prior_weight, 1.0) AS prior_weight, reported_ts FROM cur
"""

REPORTED_MODEL_AVERAGE = CURRENT_REPORTS + """
, j AS (SELECT p.*, c.posterior AS w FROM predictions p JOIN compared c USING (study, model)),
m AS (SELECT *, (sum(w * pred_mean) OVER g) / (sum(w) OVER g) AS mu FROM j WINDOW g AS (PARTITION BY study, row_id))
SELECT study, row_id, count(*)::INTEGER AS n_models, any_value(mu) AS mean,
       CASE WHEN count(pred_var) = count(*) THEN sum(w * (pred_var + (pred_mean - mu) * (pred_mean - mu))) / sum(w) END AS variance
FROM m GROUP BY study, row_id
"""

FIT_INFORMATION_CRITERIA = """
WITH p AS (SELECT DISTINCT * FROM fit_points),
g AS (SELECT study, model, count(*) AS n, any_value(n_params) AS k, sum(log_lik) AS l FROM p GROUP BY ALL)
SELECT study, model, n::BIGINT AS n, k::INTEGER AS n_params, l AS log_lik, 2 * k - 2 * l AS aic,
       CASE WHEN n > k + 1 THEN 2 * k - 2 * l + 2.0 * k * (k + 1) / (n - k - 1) END AS aicc,
       k * ln(n) - 2 * l AS bic,
       row_number() OVER (PARTITION BY study ORDER BY k * ln(n) - 2 * l, model)::INTEGER AS rank_bic
FROM g
"""

POINTWISE_DRAWS = """
WITH d AS (SELECT DISTINCT * FROM draws),
mx AS (SELECT study, model, obs_id, max(log_lik) AS m FROM d GROUP BY ALL),
pw AS (
    SELECT d.study, d.model, d.obs_id, count(*) AS s, any_value(mx.m) + ln(avg(exp(d.log_lik - mx.m))) AS lppd,
           var_samp(d.log_lik) AS p
    FROM d JOIN mx USING (study, model, obs_id) GROUP BY ALL HAVING count(*) >= 2
)
"""

DRAWS_WAIC = POINTWISE_DRAWS + """
SELECT study, model, count(*)::BIGINT AS n_obs, max(s)::INTEGER AS n_draws, sum(lppd) AS lppd, sum(p) AS p_waic,
       -2 * (sum(lppd) - sum(p)) AS waic
FROM pw GROUP BY study, model
"""

DRAWS_CONVERGENCE = """
WITH c AS (
    SELECT study, model, obs_id, chain, count(*) AS n, avg(log_lik) AS m, var_samp(log_lik) AS v
    FROM (SELECT DISTINCT study, model, obs_id, chain, draw, log_lik FROM draws) GROUP BY ALL
),
o AS (
    SELECT study, model, obs_id, min(n) AS n, avg(v) AS w, var_samp(m) AS b
    FROM c WHERE n >= 2 GROUP BY ALL HAVING count(*) >= 2
),
r AS (
    SELECT study, model, obs_id, CASE WHEN w > 0 THEN sqrt((n - 1) / n + b / w) ELSE 'infinity'::DOUBLE END AS rhat
    FROM o WHERE w > 0 OR b > 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY study, model ORDER BY rhat DESC, obs_id) AS rk,
                  count(*) OVER (PARTITION BY study, model) AS n_obs FROM r)
SELECT k.study, k.model, coalesce(n_obs, 0)::BIGINT AS n_obs, rhat AS worst_rhat, obs_id AS worst_obs_id
FROM (SELECT DISTINCT study, model FROM draws) k
LEFT JOIN ranked ON ranked.study = k.study AND ranked.model = k.model AND rk = 1
"""

WAIC_DIFFERENCES = POINTWISE_DRAWS + """
, e AS (SELECT study, model, obs_id, lppd - p AS e FROM pw),
tot AS (
    SELECT study, model, elpd, row_number() OVER (PARTITION BY study ORDER BY elpd DESC, model) AS rk
    FROM (SELECT study, model, sum(e) AS elpd FROM e GROUP BY study, model)
),
best AS (SELECT study, model AS bm, elpd AS be FROM tot WHERE rk = 1),
diff AS (
    SELECT e.study, e.model, count(*) AS m, var_samp(e.e - eb.e) AS v
    FROM e JOIN best USING (study) JOIN e eb ON eb.study = e.study AND eb.model = best.bm AND eb.obs_id = e.obs_id
    GROUP BY ALL
)
SELECT t.study, t.model, t.elpd, CASE WHEN t.rk = 1 THEN 0.0 ELSE t.elpd - b.be END AS elpd_diff,
       CASE WHEN t.rk = 1 THEN 0.0 ELSE sqrt(d.m * d.v) END AS se_diff, t.rk::INTEGER AS rank
FROM tot t JOIN best b USING (study) LEFT JOIN diff d USING (study, model)
"""

DAILY_EVENT_COUNT_EVIDENCE = """
WITH span AS (SELECT (max(CAST(ts AS DATE)) - min(CAST(ts AS DATE)) + 1) AS nd FROM events),
c AS (SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS c FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT user_id, any_value(span.nd)::BIGINT AS n_days, sum(c)::BIGINT AS events,
       lgamma(1 + sum(c)::DOUBLE) - (1 + sum(c)::DOUBLE) * ln(1 + any_value(span.nd)) - sum(lgamma(c + 1)) AS log_evidence
FROM c, span GROUP BY user_id
"""

EVENT_VALUE_FAMILY_SELECTION = """
WITH a AS (SELECT event_type, count(*) AS n, sum(value) AS s, avg(value) AS m, var_pop(value) AS v
           FROM events WHERE value IS NOT NULL GROUP BY ALL),
ev AS (
    SELECT event_type, 'exponential' AS model, n, lgamma(1 + n) - (1 + n) * ln(1 + s) AS le FROM a
    UNION ALL
    SELECT event_type, 'normal', n,
           lgamma(1 + n / 2) - (1 + n / 2) * ln(1 + n * v / 2 + n * m * m / (2 * (1 + n))) - n * ln(2 * pi()) / 2 + ln(1 / (1 + n)) / 2
    FROM a
)
SELECT event_type, model, n::BIGINT AS n, le AS log_evidence, le - mx AS log_bf,
       exp(le - mx) / sum(exp(le - mx)) OVER w AS posterior,
       row_number() OVER (PARTITION BY event_type ORDER BY le DESC, model)::INTEGER AS rank
FROM (SELECT *, max(le) OVER (PARTITION BY event_type) AS mx FROM ev) WINDOW w AS (PARTITION BY event_type)
"""

LINEITEM_FLAG_INDEPENDENCE = """
WITH u AS (SELECT l_returnflag AS x, l_linestatus AS y FROM lineitem WHERE l_returnflag IS NOT NULL AND l_linestatus IS NOT NULL),
cells AS (SELECT x, y, count(*) AS c FROM u GROUP BY ALL),
rs AS (SELECT x, sum(c) AS c FROM cells GROUP BY ALL),
cs AS (SELECT y, sum(c) AS c FROM cells GROUP BY ALL),
k AS (SELECT (SELECT count(*) FROM rs) AS r, (SELECT count(*) FROM cs) AS cc, (SELECT sum(c) FROM cells) AS n)
SELECT n::BIGINT AS n, r::INTEGER AS n_rows, cc::INTEGER AS n_cols,
       (lgamma(r * cc) - lgamma(r * cc + n) + (SELECT sum(lgamma(1 + c)) FROM cells))
       - (lgamma(r * cc) - lgamma(r * cc + n) + (SELECT sum(lgamma(cc + c) - lgamma(cc)) FROM rs))
       - (lgamma(r * cc) - lgamma(r * cc + n) + (SELECT sum(lgamma(r + c) - lgamma(r)) FROM cs)) AS log_bf
FROM k
"""

DOCUMENT_LANGUAGE_EVIDENCE = """
WITH k AS (SELECT count(DISTINCT lang) AS k FROM documents),
c AS (SELECT source, lang, count(*) AS c FROM documents WHERE lang IS NOT NULL AND source IS NOT NULL GROUP BY ALL)
SELECT source, sum(c)::BIGINT AS n, count(*)::INTEGER AS n_langs,
       lgamma(any_value(k.k)) - lgamma(any_value(k.k) + sum(c)) + sum(lgamma(1 + c)) AS log_evidence
FROM c, k GROUP BY source
"""

QUALITY_POOLING_BY_LANGUAGE = """
WITH j AS (SELECT d.lang, l.quality FROM labels l JOIN documents d USING (doc_id)
           WHERE l.quality IS NOT NULL AND d.lang IS NOT NULL),
a AS (SELECT lang, count(*) AS n, sum(quality)::DOUBLE AS s FROM j GROUP BY ALL)
SELECT sum(n)::BIGINT AS n, count(*)::INTEGER AS n_langs,
       sum(lgamma(1 + s) + lgamma(1 + n - s) - lgamma(2 + n))
       - (lgamma(1 + sum(s)) + lgamma(1 + sum(n) - sum(s)) - lgamma(2 + sum(n))) AS log_bf_differ
FROM a
"""

STUDY_SELECTION_REPORT = CURRENT_REPORTS + """
, dd AS (SELECT DISTINCT * FROM draws),
mx AS (SELECT study, model, obs_id, max(log_lik) AS m FROM dd GROUP BY ALL),
pw AS (
    SELECT dd.study, dd.model, dd.obs_id, any_value(mx.m) + ln(avg(exp(dd.log_lik - mx.m))) AS lppd, var_samp(dd.log_lik) AS p
    FROM dd JOIN mx USING (study, model, obs_id) GROUP BY ALL HAVING count(*) >= 2
),
wa AS (SELECT study, model, -2 * (sum(lppd) - sum(p)) AS waic FROM pw GROUP BY ALL),
fp AS (SELECT DISTINCT * FROM fit_points),
bi AS (SELECT study, model, any_value(n_params) * ln(count(*)) - 2 * sum(log_lik) AS bic FROM fp GROUP BY ALL),
keys AS (SELECT study, model FROM wa UNION SELECT study, model FROM bi UNION SELECT study, model FROM cur),
j AS (
    SELECT k.study, k.model, wa.waic, bi.bic, c.posterior
    FROM keys k LEFT JOIN wa USING (study, model) LEFT JOIN bi USING (study, model) LEFT JOIN compared c USING (study, model)
)
SELECT study, model, waic, bic, posterior,
       CASE WHEN waic IS NOT NULL THEN row_number() OVER (PARTITION BY study ORDER BY waic IS NULL, waic, model) END::INTEGER AS rank_waic,
       CASE WHEN bic IS NOT NULL THEN row_number() OVER (PARTITION BY study ORDER BY bic IS NULL, bic, model) END::INTEGER AS rank_bic
FROM j
"""

# Normal against exponential winner from count, sum, mean, var_pop and min columns.
_WINNER = """
CASE WHEN {lo} < 0 OR
  lgamma(1 + {n} / 2) - (1 + {n} / 2) * ln(1 + {n} * {v} / 2 + {n} * {m} * {m} / (2 * (1 + {n})))
  - {n} * ln(2 * pi()) / 2 + ln(1 / (1 + {n})) / 2 > lgamma(1 + {n}) - (1 + {n}) * ln(1 + {s})
THEN 'normal' ELSE 'exponential' END"""

SENSOR_FAMILY_DRIFT = READING_CTES + """
, w AS (
    SELECT sensor_id, CAST(date_trunc('week', CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week,
           count(*) AS n, sum(value) AS s, avg(value) AS m, var_pop(value) AS v, min(value) AS lo
    FROM rv GROUP BY ALL
),
o AS (SELECT sensor_id, count(*) AS n, sum(value) AS s, avg(value) AS m, var_pop(value) AS v, min(value) AS lo FROM rv GROUP BY ALL),
j AS (
    SELECT w.sensor_id, w.week, w.n,
           """ + _WINNER.format(n="w.n", s="w.s", m="w.m", v="w.v", lo="w.lo") + """ AS week_winner,
           """ + _WINNER.format(n="o.n", s="o.s", m="o.m", v="o.v", lo="o.lo") + """ AS overall_winner
    FROM w JOIN o USING (sensor_id)
)
SELECT sensor_id, week, n::BIGINT AS n, week_winner, overall_winner, week_winner <> overall_winner AS differs FROM j
"""

REFERENCE_SQL: dict[str, str] = {
    "conversion_evidence": CONVERSION_EVIDENCE,
    "channel_categorical_evidence": CHANNEL_CATEGORICAL_EVIDENCE,
    "action_count_evidence": ACTION_COUNT_EVIDENCE,
    "spend_exponential_evidence": SPEND_EXPONENTIAL_EVIDENCE,
    "conversion_pooling_test": CONVERSION_POOLING_TEST,
    "action_count_pooling_test": ACTION_COUNT_POOLING_TEST,
    "spend_pooling_test": SPEND_POOLING_TEST,
    "revenue_pooling_test": REVENUE_POOLING_TEST,
    "covariate_balance_check": COVARIATE_BALANCE_CHECK,
    "spend_change_point": SPEND_CHANGE_POINT,
    "experiment_readout": EXPERIMENT_READOUT,
    "trial_readout_stream": EXPERIMENT_READOUT,
    "spend_family_selection": SPEND_FAMILY_SELECTION,
    "segment_heterogeneity": SEGMENT_HETEROGENEITY,
    "device_conversion_independence": DEVICE_CONVERSION_INDEPENDENCE,
    "prior_sensitivity_grid": PRIOR_SENSITIVITY_GRID,
    "sample_ratio_mismatch": SAMPLE_RATIO_MISMATCH,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "snapshot_sufficient_stats": SNAPSHOT_SUFFICIENT_STATS,
    "merge_sufficient_stats": SNAPSHOT_SUFFICIENT_STATS,
    "trial_rejects": TRIAL_REJECTS,
    "ingest_trials": INGEST_TRIALS,
    "conversion_cv_score": CONVERSION_CV_SCORE,
    "spend_cv_score": SPEND_CV_SCORE,
    "lognormal_vs_exponential_spend": LOGNORMAL_VS_EXPONENTIAL_SPEND,
    "cumulative_conversion_evidence": CUMULATIVE_CONVERSION_EVIDENCE,
    "first_decisive_day": FIRST_DECISIVE_DAY,
    "conversion_change_point": CONVERSION_CHANGE_POINT,
    "event_value_change_point": EVENT_VALUE_CHANGE_POINT,
    "evidence_monitor_windows": EVIDENCE_MONITOR_WINDOWS,
    "evidence_monitor_running": EVIDENCE_MONITOR_RUNNING,
    "evidence_monitor_sliding": EVIDENCE_MONITOR_SLIDING,
    "ingest_readings_stream": INGEST_READINGS_STREAM,
    "daily_event_count_evidence": DAILY_EVENT_COUNT_EVIDENCE,
    "event_value_family_selection": EVENT_VALUE_FAMILY_SELECTION,
    "lineitem_flag_independence": LINEITEM_FLAG_INDEPENDENCE,
    "document_language_evidence": DOCUMENT_LANGUAGE_EVIDENCE,
    "quality_pooling_by_language": QUALITY_POOLING_BY_LANGUAGE,
}

"""Shared SQL fragments for the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from clickcast.layout import CLICK_LOG

NUMBERS = CLICK_LOG.numbers
CATEGORIES = CLICK_LOG.categories
FEATURES = CLICK_LOG.features
NUMBER_PATTERN = r"-?[0-9]{1,18}(\.[0-9]+)?"


def format_columns(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Format and join the template per column, with {0} as its name and {1} its 1-based index."""
    return separator.join(
        template.format(name, i) for i, name in enumerate(columns, start=1)
    )


ALL_IMPRESSIONS = f"""(
    SELECT 'impressions' AS source, row_id, label, {format_columns("{0}", FEATURES)} FROM impressions
    UNION ALL
    SELECT 'new_impressions', row_id, NULL, {format_columns("{0}", FEATURES)} FROM new_impressions
)"""

LABELLED_PREDICTIONS = """(
    SELECT l.*, i.label, coalesce(i.c1, '') AS site, probability BETWEEN 0 AND 1 AS is_valid,
        CASE probability WHEN 0 THEN 1e-11 WHEN 1 THEN 1 - 1e-11 ELSE probability END AS nudged,
        CASE WHEN is_valid THEN 0 - ln(if(label = 1, nudged, 1 - nudged)) END AS loss
    FROM prediction_log l JOIN impressions i USING (row_id)
)"""


def validated_lines_sql(table: str) -> str:
    """Build SQL adding `id` and `fields` to each line, plus `reason` and `bad_field` if invalid."""
    n_labels = int(table == "train_lines")
    invalid_number_cases = format_columns(
        "WHEN NOT regexp_full_match(features[{1}], plain) THEN '{0}'", NUMBERS, " "
    )
    return f"""(
    SELECT *, 59999999 + row_number() OVER (ORDER BY line_pos) AS id,
        string_split(line_text, chr(9)) AS fields,
        fields[{n_labels + 1}:] AS features,
        '({NUMBER_PATTERN})?' AS plain,
        CASE WHEN len(features) <> {len(FEATURES)} THEN NULL
            WHEN {n_labels} = 1 AND fields[1] NOT IN ('0', '1') THEN 'label'
            {invalid_number_cases} END AS bad_field,
        CASE WHEN len(features) <> {len(FEATURES)} THEN 'field_count'
            WHEN bad_field = 'label' THEN 'label'
            WHEN bad_field IS NOT NULL THEN 'number' END AS reason
    FROM {table}
)"""


TYPED_FEATURES = ", ".join(
    f"if(reason IS NULL, nullif(features[{i}], ''), NULL)"
    f"::{'DOUBLE' if name in NUMBERS else 'VARCHAR'} AS {name}"
    for i, name in enumerate(FEATURES, start=1)
)
TRAIN_ROWS = f"""(
    SELECT line_pos, file_name, try_cast(fields[1] AS INTEGER) AS label, {TYPED_FEATURES}
    FROM {validated_lines_sql("train_lines")} WHERE reason IS NULL
)"""
TEST_ROWS = f"""(
    SELECT id, line_pos, {TYPED_FEATURES} FROM {validated_lines_sql("test_lines")} WHERE reason IS NULL
)"""


def unpivot_sql(
    relation: str, columns: Iterable[str], id_columns: str = "1 AS one"
) -> str:
    """Build SQL that unpivots columns into (feature, feature_id, value) rows, with '' for null."""
    feature_ids = [CLICK_LOG.feature_ids[name] for name in columns]
    return f"""(
    SELECT {id_columns}, unnest([{format_columns("'{0}'", columns)}]) AS feature, unnest({feature_ids}) AS feature_id,
        unnest([{format_columns("coalesce({0}::VARCHAR, '')", columns)}]) AS value
    FROM {relation}
)"""


def unpivot_numeric_sql(relation: str, id_columns: str) -> str:
    return f"(SELECT *, nullif(value, '')::DOUBLE AS number FROM {unpivot_sql(relation, NUMBERS, id_columns)})"


def standardize_sql(
    relation: str, fit_relation: str, stddev_func: str = "stddev_pop", missing: int = 0
) -> str:
    """Build SQL that standardises numeric features with statistics from `fit_relation`."""
    template = (
        f"if({{0}} IS NULL, {missing}, coalesce(({{0}} - (SELECT avg({{0}}) FROM {fit_relation}))"
        f" / (SELECT {stddev_func}({{0}}) FROM {fit_relation} HAVING min({{0}}) < max({{0}})), 0)) AS {{0}}"
    )
    return f"(SELECT * REPLACE ({format_columns(template, NUMBERS)}) FROM {relation})"


_PRODUCTS = [f"{a} * {b}" for i, a in enumerate(NUMBERS) for b in NUMBERS[i:]]
NUMERIC_TERMS = f"[{', '.join([*NUMBERS, *_PRODUCTS])}]"
CROSSES = f"[{', '.join(f'concat({a}, {b})' for a, b in CLICK_LOG.crosses.values())}]"
TOKENS = f"""list_distinct(list_transform(
    list_concat([{format_columns("concat({0})", CATEGORIES)}], {CROSSES}),
    lambda text, place: text || (place + {len(NUMBERS) - 1})
))"""


def bucket(token: str, n_buckets: int | str) -> str:
    """Build SQL for a token's hash bucket: its MD5 digest modulo `n_buckets`."""
    high, low = (
        f"('0x' || substr(md5({token}), {start}, 16))::UBIGINT" for start in (1, 17)
    )
    return f"((({high}::UHUGEINT << 64) + {low}) % {n_buckets}::UHUGEINT)::INTEGER"


def slot_values(scaled_relation: str, key: str) -> str:
    """Build SQL for the non-zero (key, slot, value) entries of the hashed quadratic vectors."""
    n_terms = CLICK_LOG.n_numeric_terms
    return f"""(
    WITH scaled AS MATERIALIZED {scaled_relation}
    SELECT * FROM (
        SELECT {key}, unnest(range({n_terms}))::INTEGER AS slot, unnest({NUMERIC_TERMS}) AS value
        FROM scaled
    ) WHERE value <> 0
    UNION ALL
    SELECT {key}, {n_terms} + {bucket("token", 131072)} AS slot, count(*)::DOUBLE
    FROM (SELECT {key}, unnest({TOKENS}) AS token FROM scaled) GROUP BY ALL
)"""


def linear_scores_sql(
    relation: str, fit_relation: str, key: str, extra_columns: str = "1 AS one"
) -> str:
    """Build SQL that computes `margin` and `probability` for each row and saved model.

    Numeric features are standardised with statistics from `fit_relation`.
    """
    return f"""(
    SELECT {key}, {extra_columns}, model_name, intercept + coalesce(product, 0) AS margin,
        1 / (1 + exp(-greatest(-20, least(20, margin)))) AS probability
    FROM (SELECT *, unnest((SELECT list(model_name) FROM linear_models)) AS model_name FROM {relation})
    JOIN linear_models USING (model_name)
    LEFT JOIN (
        SELECT {key}, model_name, sum(weight * value) AS product
        FROM {slot_values(standardize_sql(relation, fit_relation), key)} JOIN linear_weights USING (slot)
        GROUP BY ALL
    ) USING ({key}, model_name)
)"""


def loss(probability: str) -> str:
    return f"-ln(if(label = 1, {probability}, 1 - {probability}))"


def tree_paths_sql(relation: str, key: str) -> str:
    """Build SQL for each row's decision paths, with feature, leaf value and `is_missing` per node."""
    return f"""(
    WITH RECURSIVE cells AS MATERIALIZED {unpivot_sql(relation, FEATURES, key)},
    path AS (
        SELECT {key}, unnest((SELECT list(DISTINCT round_no) FROM tree_nodes)) AS round_no,
            1 AS node_no
        FROM {relation}
        UNION ALL
        SELECT {key}, round_no, 2 * node_no + if(
            CASE WHEN value = '' THEN missing_left
                WHEN feature_id < {len(NUMBERS)} THEN value::DOUBLE < threshold
                ELSE value = category END, 0, 1)
        FROM path JOIN tree_nodes USING (round_no, node_no) JOIN cells USING ({key}, feature)
    )
    SELECT {key}, round_no, feature, coalesce(leaf_value, 0) AS leaf_value, value = '' AS is_missing
    FROM path JOIN tree_nodes USING (round_no, node_no) LEFT JOIN cells USING ({key}, feature)
)"""


def mask_unseen_sql(relation: str) -> str:
    """Build SQL that replaces null and unseen categorical values with '' and adds `n_masked`."""
    is_known = "{0} IN (SELECT {0} FROM impressions WHERE {0} IS NOT NULL)"
    masked_columns = format_columns(f"if({is_known}, {{0}}, '') AS {{0}}", CATEGORIES)
    n_masked = format_columns(
        f"if({{0}} <> '' AND NOT {is_known}, 1, 0)", CATEGORIES, " + "
    )
    return (
        f"(SELECT * REPLACE ({masked_columns}), {n_masked} AS n_masked FROM {relation})"
    )

"""DuckDB queries for model registration results and registry listings."""

REGISTRATIONS = """
WITH requests AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY created_time, model_id) AS turn
    FROM inference_models),
decided AS (
    SELECT model_id, model_name, customer_group,
           (SELECT arg_min(other.model_id, other.turn) FROM requests other
            WHERE other.model_name = own.model_name AND (other.turn = 1 OR other.model_type != 'SVM')
              AND (own.model_type = 'SVM' OR other.customer_group = own.customer_group)) AS registered_id
    FROM requests own)
SELECT model_id, model_name, customer_group, registered_id = model_id AS accepted, registered_id FROM decided
"""

MODELS = """
SELECT * EXCLUDE (dataset, layers, evaluations) REPLACE (strftime(created_time, '%Y-%m-%d %H:%M') AS created_time)
FROM inference_models
"""

_ALL_LAYERS = """
SELECT model_id, model_type, layer.* FROM (SELECT *, unnest(layers) AS layer FROM inference_models)
WHERE layer IS NOT NULL
"""

LAYERS = f"SELECT * EXCLUDE (model_type) FROM ({_ALL_LAYERS}) WHERE model_type != 'SVM'"

DATASETS = """
SELECT dataset_id, dataset.experiment_name, dataset.start_time, dataset.end_time,
       strftime(dataset.created_time, '%Y-%m-%d %H:%M') AS created_time
FROM inference_models WHERE dataset IS NOT NULL QUALIFY model_id = min(model_id) OVER (PARTITION BY dataset_id)
"""

EVALUATIONS = """
SELECT model_id, model_name AS experiment_name, customer_group, dataset_id, entry.f1_score, entry.accuracy,
       strftime(entry.created_time, '%Y-%m-%d %H:%M') AS created_time
FROM (SELECT *, unnest(evaluations) AS entry FROM inference_models) WHERE entry IS NOT NULL
"""

SELECTION_OPTIONS = f"""
SELECT 'model' AS list_name, model_id AS entry_id, model_name AS entry_name FROM inference_models
UNION ALL SELECT DISTINCT 'model_layer', model_id, NULL FROM ({_ALL_LAYERS})
UNION ALL SELECT 'dataset', dataset_id, experiment_name FROM ({DATASETS})
UNION ALL SELECT 'evaluation', model_id, experiment_name FROM ({EVALUATIONS})
UNION ALL SELECT DISTINCT 'cluster_model', NULL, model_name FROM cluster_models
"""

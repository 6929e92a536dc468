WITH layers AS (
    SELECT run_id, try_cast(content AS INT[]) AS hidden_layers
    FROM ${typed_params}
    WHERE param = 'hidden_layers' AND json_valid(content)
      AND regexp_full_match(content, '\s*\[\s*(-?[0-9]+\s*(,\s*-?[0-9]+\s*)*)?\]\s*')
      AND list_count(hidden_layers) = len(hidden_layers)
)
SELECT run_id, hidden_layers, len(hidden_layers)::INT AS n_layers,
       max(content) FILTER (param = 'activation') AS activation,
       max(lower(content)) FILTER (param = 'optimizer') AS optimizer,
       max(CASE lower(content) WHEN 'true' THEN true WHEN 'false' THEN false END)
           FILTER (param = 'batch_norm') AS batch_norm,
       max(as_decimal) FILTER (param = 'dropout') AS dropout,
       max(as_decimal) FILTER (param = 'learning_rate') AS learning_rate,
       max(as_decimal) FILTER (param = 'weight_decay') AS weight_decay,
       max(as_integer) FILTER (param = 'batch_size') AS batch_size,
       max(as_integer) FILTER (param = 'epochs') AS epochs,
       max(as_integer) FILTER (param = 'early_stopping_patience') AS early_stopping_patience
FROM runs LEFT JOIN layers USING (run_id) LEFT JOIN ${typed_params} USING (run_id)
GROUP BY run_id, hidden_layers

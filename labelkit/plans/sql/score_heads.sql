-- Every clean embedding scored by every supplied head (DuckDB)
with f as (
  select distinct on (path) path, cast(embedding as double[]) as x from features
  where not coalesce(list_bool_or(list_transform(embedding, lambda v: isnan(v))), true)
),
h as (select distinct on (model_id, label) model_id, label, weights, bias from head_weights)
select h.model_id, f.path, h.label, 1.0 / (1.0 + exp(-(list_dot_product(f.x, h.weights) + h.bias))) as score
from f, h

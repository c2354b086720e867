-- Standing silver after the latest load day has been merged into it.
WITH pairs AS (
    SELECT stored, fresh,
           CASE WHEN fresh.bronze_id IS NULL THEN 'kept'
                WHEN stored.bronze_id IS NULL THEN 'inserted'
                WHEN struct_update(stored, bronze_id := 0)
                     IS DISTINCT FROM struct_update(fresh, bronze_id := 0) THEN 'updated'
                ELSE 'unchanged' END AS acao
    FROM (SELECT * EXCLUDE (processed_at) FROM produtos_clean) AS stored
    FULL JOIN ${silver_basic} AS fresh
      ON stored.produto IS NOT DISTINCT FROM fresh.produto
     AND stored.data_compra IS NOT DISTINCT FROM fresh.data_compra
     AND stored.vendedor IS NOT DISTINCT FROM fresh.vendedor
)
SELECT unnest(if(acao IN ('inserted', 'updated'), fresh, stored)), acao
FROM pairs

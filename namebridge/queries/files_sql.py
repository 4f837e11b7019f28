"""DuckDB reference SQL for the expected contents of the loaded training files."""

from namebridge.queries.steps_sql import MISSING_NAME_LIST

LOADED_TRAINING_ROWS = f"""
    SELECT origin, record_id, if(name IN {MISSING_NAME_LIST}, NULL, name) AS name, true_company_id
    FROM (SELECT 'companies' AS origin, company_id AS record_id, name, NULL::bigint AS true_company_id FROM companies
          UNION ALL SELECT 'labelled_names', train_index, name, company_id FROM labelled_names)"""

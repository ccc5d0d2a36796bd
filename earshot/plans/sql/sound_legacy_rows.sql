-- The legacy rows that the migration takes.
SELECT * FROM ${split_legacy_rows} ANTI JOIN ${legacy_migration_check} USING (id)

"""Table maintenance: retention, compaction, corrections, migration, sharding and backups."""

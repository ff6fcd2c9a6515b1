"""Warehouse models by layer: raw (as ingested), ods (validated), dds (joined and cleaned) and cdm (aggregated)."""

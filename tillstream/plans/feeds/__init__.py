"""Raw feed ingestion, archiving, mirroring and audits."""

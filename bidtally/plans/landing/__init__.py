"""Landing table jobs: file ingestion, payload monitoring and retention."""

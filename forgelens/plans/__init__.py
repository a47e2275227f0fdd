"""End-to-end pipelines for collection, validation, loading and modelling that can resume after any stage."""

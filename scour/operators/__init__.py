"""DataFrame-to-DataFrame operators: profiling, diagnostics, cleaning,
features, browsing and model-based evaluation."""

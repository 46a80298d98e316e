"""DataFrame-in, DataFrame-out operators: profiling, spatial search and clustering,
catalog documents, sampling, features, models, metrics, augmentation and QA."""

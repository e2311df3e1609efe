"""Text classifiers: training, evaluation and scoring."""

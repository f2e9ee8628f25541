"""DataFrame-to-DataFrame operators: points, encodings, trends, comparisons, ranks and models."""

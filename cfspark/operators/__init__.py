"""DataFrame-to-DataFrame operators: cleaning, profiles, similarity,
recommendation, factorisation, evaluation and sketches."""

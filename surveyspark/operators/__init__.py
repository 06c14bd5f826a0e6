"""Generic DataFrame operators: cleaning by codebook, grouped summaries,
nearest neighbours, synthetic oversampling and reproducible splits."""

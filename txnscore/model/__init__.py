"""The fraud model: feature encoding, random forest, training and scoring."""

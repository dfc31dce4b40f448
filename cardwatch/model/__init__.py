"""The random-forest fraud model: input preparation, training, evaluation,
persistence and scoring, all with Spark MLlib."""

"""DataFrame -> DataFrame steps: preprocessing, vocabularies, topic fits, drift, classifier, reports."""

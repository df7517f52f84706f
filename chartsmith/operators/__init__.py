"""Generic DataFrame -> DataFrame operators, free of any music-domain knowledge."""

"""Generic DataFrame -> DataFrame operators; none of them knows about customs."""

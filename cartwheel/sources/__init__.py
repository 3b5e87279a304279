"""Reading and writing stored tables, the topic and the dead-letter store."""

"""Sources and sinks: table schemas, the raw CSV feed reader and parser, and the warehouse store."""

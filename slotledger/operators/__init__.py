"""``DataFrame -> DataFrame`` steps. None of them collects data to the driver."""

"""``DataFrame -> DataFrame`` transforms, one concern per module."""

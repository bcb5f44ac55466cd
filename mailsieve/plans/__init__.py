"""The composed daily build (``build.Build``) and the named jobs over it (``jobs``)."""

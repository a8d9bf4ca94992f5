"""Named business measures that can be grouped and filtered by any dimension attribute."""

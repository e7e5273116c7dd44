"""Reports comparing VM sizes, regions and purchase models within a price matrix snapshot."""

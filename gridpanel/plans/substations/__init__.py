"""Jobs that map substation codes to stations and regions."""

"""Text templates for common license declarations, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license declaration. ``terms`` is the category of use the license allows."""

    license: str
    terms: str
    text: str


def _gnu_header(name: str, version: str) -> str:
    return (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version."
    )


def _gnu_templates(spdx_id: str, name: str, version: str) -> list[Template]:
    variants = (
        f"{name}, version {version}",
        f"{name} v{version}",
        _gnu_header(name, version),
    )
    return [Template(spdx_id, "copyleft", text) for text in variants]


def _creative_commons_templates(code: str, name: str, terms: str) -> list[Template]:
    return [
        Template(f"CC-{code}-{version}", terms, text)
        for version in ("3.0", "4.0")
        for text in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ]


# Short notices, and the opening words of the standard headers and license texts.
TEMPLATES = (
    Template("LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"),
    Template("MIT", "permissive", "under the MIT License"),
    Template("MIT", "permissive", "SPDX-License-Identifier: MIT"),
    Template(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template("Apache-2.0", "permissive", "Apache License, Version 2.0"),
    Template("Apache-2.0", "permissive", "Apache License 2.0"),
    Template("Apache-2.0", "permissive", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "LicenseRef-BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("BSD-2-Clause", "permissive", "BSD 2-Clause License"),
    Template("BSD-3-Clause", "permissive", "BSD 3-Clause License"),
    Template(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template("MPL-2.0", "copyleft", "Mozilla Public License, v. 2.0"),
    Template("MPL-2.0", "copyleft", "Mozilla Public License, Version 2.0"),
    *_gnu_templates("GPL-2.0", "GNU General Public License", "2"),
    *_gnu_templates("GPL-3.0", "GNU General Public License", "3"),
    *_gnu_templates("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_templates("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_gnu_templates("AGPL-3.0", "GNU Affero General Public License", "3"),
    *_creative_commons_templates("BY", "Attribution", "permissive"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "no derivatives"
    ),
    *_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "non-commercial"
    ),
    *_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"
    ),
    *_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"
    ),
    Template("CC0-1.0", "public domain", "CC0 1.0 Universal"),
    Template(
        "Unlicense",
        "public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
)

from channelmart.cli import main

raise SystemExit(main())
